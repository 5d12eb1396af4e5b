WITH exported AS (SELECT DISTINCT * FROM feature_exports WHERE feature_id IS NOT NULL)
SELECT batch_date, e.feature_id, CASE WHEN c.feature_id IS NULL THEN 'not_in_catalog' ELSE 'changed' END AS difference,
    e.name AS exported_name, e.category AS exported_category, e.introduced_at AS exported_introduced_at,
    c.name AS catalog_name, c.category AS catalog_category, c.introduced_at AS catalog_introduced_at
FROM exported e LEFT JOIN dim_feature c ON c.feature_id = e.feature_id
WHERE c.feature_id IS NULL OR e.name IS DISTINCT FROM c.name OR e.category IS DISTINCT FROM c.category
    OR e.introduced_at IS DISTINCT FROM c.introduced_at
UNION ALL
SELECT batch_date, feature_id, 'not_exported', NULL, NULL, NULL, name, category, introduced_at
FROM (SELECT *, unnest((SELECT list(DISTINCT batch_date) FROM feature_exports)) AS batch_date FROM dim_feature)
ANTI JOIN exported USING (batch_date, feature_id)
