SELECT e.usage_id, tenant_sk, user_sk, feature_sk, strftime(used_at, '%Y%m%d')::INT AS date_id, used_at, duration_sec
FROM ${quarantined_usage} e
JOIN dim_tenant t ON t.tenant_id = e.tenant_id
JOIN dim_feature f ON f.feature_id = e.feature_id
JOIN dim_user v ON v.user_id = e.user_id AND used_at::DATE BETWEEN valid_from AND coalesce(valid_to, 'infinity')
WHERE e.usage_id IS NOT NULL AND e.feature_id <> '' AND duration_sec >= 0
    AND e.usage_id NOT IN (SELECT usage_id FROM fact_usage)
QUALIFY row_number() OVER (
    PARTITION BY e.usage_id ORDER BY used_at DESC, e.tenant_id, e.user_id, e.feature_id, duration_sec, valid_from DESC
) = 1
