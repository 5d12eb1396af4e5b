-- Everything but the keys of new features, which are free to choose.
SELECT e.feature_id, d.feature_sk AS stored_sk, e.name, e.category, e.introduced_at
FROM feature_exports e LEFT JOIN dim_feature d USING (feature_id)
WHERE batch_date = (SELECT max(batch_date) FROM feature_exports)
    AND e.feature_id IS NOT NULL AND e.name IS NOT NULL AND e.category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.feature_id ORDER BY e.name, e.category, e.introduced_at) = 1
