WITH errors AS (
    SELECT batch_date, difference FROM ${feature_catalog_drift}
    UNION ALL
    SELECT batch_date, CASE WHEN feature_id IS NULL THEN 'null_key' END FROM feature_exports
)
SELECT batch_date, count(*) FILTER (difference = 'not_in_catalog') AS not_in_catalog,
    count(*) FILTER (difference = 'changed') AS changed, count(*) FILTER (difference = 'not_exported') AS not_exported,
    count(*) FILTER (difference = 'null_key') AS null_keys, count(difference) AS rows_rejected,
    rows_rejected = 0 AS passed, 'success' AS status
FROM errors GROUP BY batch_date
