WITH checks (check_name, rows_checked, violations) AS (
    SELECT 'fact_tenant_fk', count(*), count(*) FILTER (tenant_sk NOT IN (SELECT tenant_sk FROM dim_tenant))
    FROM fact_usage
    UNION ALL
    SELECT 'fact_user_fk', count(*), count(*) FILTER (user_sk NOT IN (SELECT user_sk FROM dim_user)) FROM fact_usage
    UNION ALL
    SELECT 'fact_feature_fk', count(*), count(*) FILTER (feature_sk NOT IN (SELECT feature_sk FROM dim_feature))
    FROM fact_usage
    UNION ALL
    SELECT 'fact_date_code', count(*), count(*) FILTER (date_id <> strftime(used_at, '%Y%m%d')::INT) FROM fact_usage
    UNION ALL
    SELECT 'fact_unique', count(*), count(usage_id) - count(DISTINCT usage_id) FROM fact_usage
    UNION ALL
    SELECT 'usage_not_null', count(*),
        count(*) - count(usage_id || tenant_id || user_id || feature_id || used_at || duration_sec)
    FROM feature_usage
    UNION ALL
    SELECT 'usage_unique', count(*), count(usage_id) - count(DISTINCT usage_id) FROM feature_usage
    UNION ALL
    SELECT 'tenant_unique', count(*), count(tenant_id) - count(DISTINCT batch_date || tenant_id) FROM tenant_exports
    UNION ALL
    SELECT 'user_unique', count(*), count(user_id) - count(DISTINCT batch_date || user_id) FROM user_exports
)
SELECT *, violations = 0 AS passed FROM checks
