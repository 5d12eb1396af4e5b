SELECT 'staging_count' AS check_name, 'staging.tenant' AS object_name, 'rows_in_staging' AS metric_name,
    count(*) AS metric_value, NULL::BOOLEAN AS passed
FROM tenant_exports WHERE batch_date = ${load_day}
UNION ALL
SELECT 'staging_count', 'staging.user', 'rows_in_staging', count(*), NULL
FROM user_exports WHERE batch_date = ${load_day}
UNION ALL
SELECT 'staging_count', 'staging.feature_usage', 'rows_in_staging', count(*), NULL FROM feature_usage
UNION ALL
SELECT 'load_dim', 'dw.dim_tenant', 'rows_upserted', count(DISTINCT tenant_id), NULL
FROM tenant_exports WHERE batch_date = ${load_day}
UNION ALL
SELECT 'load_dim', 'dw.dim_user', 'rows_inserted_or_updated', count(*), NULL
FROM ${detect_user_changes} WHERE outcome <> 'unknown_tenant'
UNION ALL
SELECT 'load_fact', 'dw.fact_feature_usage', 'rows_upserted', count(DISTINCT usage_id), NULL
FROM ${usage_after_load} WHERE failure IS NULL
UNION ALL
SELECT 'dq_summary', 'dq.rejected_rows', 'rows_rejected', count(*), count(*) = 0 FROM ${quarantine_all_rules_values}
