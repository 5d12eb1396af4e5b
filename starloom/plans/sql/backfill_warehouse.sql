SELECT usage_id, e.tenant_id, e.user_id, role, valid_from, feature_id, date_id, used_at, duration_sec
FROM ${valid_usage} e
JOIN ${rebuild_user_history} v
    ON v.user_id = e.user_id AND used_at::DATE BETWEEN valid_from AND coalesce(valid_to, 'infinity')
WHERE e.tenant_id IN (SELECT tenant_id FROM tenant_exports) AND feature_id IN (SELECT feature_id FROM dim_feature)
QUALIFY row_number() OVER (
    PARTITION BY usage_id ORDER BY used_at DESC, e.tenant_id, e.user_id, feature_id, duration_sec
) = 1
