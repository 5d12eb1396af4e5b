SELECT target_table, batch_date, count(*) AS row_count, min(used_at)::DATE AS first_day, max(used_at)::DATE AS last_day
FROM (
    SELECT 'staging.feature_usage' AS target_table, batch_date, used_at FROM feature_usage
    UNION ALL SELECT 'staging.tenant', batch_date, NULL FROM tenant_exports
    UNION ALL SELECT 'staging.user', batch_date, NULL FROM user_exports
    UNION ALL SELECT 'staging.feature', batch_date, NULL FROM feature_exports
)
GROUP BY target_table, batch_date
