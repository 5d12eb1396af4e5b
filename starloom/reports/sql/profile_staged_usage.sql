SELECT batch_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count
FROM (
    SELECT batch_date,
        unnest(['usage_id', 'tenant_id', 'user_id', 'feature_id', 'used_at', 'duration_sec']) AS column_name,
        unnest([usage_id, tenant_id, user_id, feature_id, used_at::VARCHAR, duration_sec::VARCHAR]) AS text
    FROM feature_usage
)
GROUP BY ALL
