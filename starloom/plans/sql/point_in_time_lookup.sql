SELECT usage_id, e.user_id, used_at, user_sk, role, valid_from, v.tenant_id AS user_tenant_id
FROM (SELECT *, row_number() OVER () AS row_id FROM feature_usage) e
LEFT JOIN dim_user v ON v.user_id = e.user_id AND used_at::DATE BETWEEN valid_from AND coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY valid_from DESC) = 1
