WITH checks (check_name, rows_checked, sound_rows) AS (
    SELECT 'dim_tenant required', count(*), count(tenant_sk || tenant_id || updated_at) FROM dim_tenant
    UNION ALL
    SELECT 'dim_user required', count(*), count(user_sk || user_id || role || valid_from || is_current || scd_hash)
    FROM dim_user
    UNION ALL
    SELECT 'dim_feature required', count(*), count(feature_sk || feature_id || name || category) FROM dim_feature
    UNION ALL
    SELECT 'fact_usage required', count(*),
        count(usage_id || tenant_sk || user_sk || feature_sk || date_id || used_at || duration_sec)
    FROM fact_usage
    UNION ALL
    SELECT 'etl_runs required', count(*), count(run_id || job_name || batch_date || started_at || status) FROM etl_runs
    UNION ALL
    SELECT 'rejected_rows required', count(*),
        count(run_id || source_table || reject_reason || reject_severity || record_payload || rejected_at)
    FROM rejected_rows
    UNION ALL SELECT 'dim_tenant unique tenant_sk', count(*), count(DISTINCT tenant_sk) FROM dim_tenant
    UNION ALL SELECT 'dim_tenant unique tenant_id', count(*), count(DISTINCT tenant_id) FROM dim_tenant
    UNION ALL SELECT 'dim_user unique user_sk', count(*), count(DISTINCT user_sk) FROM dim_user
    UNION ALL SELECT 'dim_user unique user_id, valid_from', count(*), count(DISTINCT user_id || valid_from)
    FROM dim_user
    UNION ALL SELECT 'dim_feature unique feature_sk', count(*), count(DISTINCT feature_sk) FROM dim_feature
    UNION ALL SELECT 'dim_feature unique feature_id', count(*), count(DISTINCT feature_id) FROM dim_feature
    UNION ALL SELECT 'fact_usage unique usage_id', count(*), count(DISTINCT usage_id) FROM fact_usage
    UNION ALL SELECT 'etl_runs unique run_id', count(*), count(DISTINCT run_id) FROM etl_runs
    UNION ALL SELECT 'dim_user one current version', count(*), count(DISTINCT user_id) FROM dim_user WHERE is_current
    UNION ALL
    SELECT 'dim_user known tenant', count(*),
        count(*) FILTER (tenant_id IS NULL OR tenant_id IN (SELECT tenant_id FROM dim_tenant))
    FROM dim_user
    UNION ALL
    SELECT 'rejected_rows known run', count(*), count(*) FILTER (run_id IN (SELECT run_id FROM etl_runs))
    FROM rejected_rows
)
SELECT check_name, rows_checked, rows_checked - sound_rows AS violations, violations = 0 AS passed FROM checks
