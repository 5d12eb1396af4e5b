-- Valid usage with the keys that the stored dimensions give it.
SELECT e.*, t.tenant_sk, f.feature_sk, v.user_sk
FROM ${valid_usage} e
LEFT JOIN dim_tenant t ON t.tenant_id = e.tenant_id
LEFT JOIN dim_feature f ON f.feature_id = e.feature_id
LEFT JOIN dim_user v
    ON v.user_id = e.user_id AND e.used_at::DATE BETWEEN v.valid_from AND coalesce(v.valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY v.valid_from DESC) = 1
