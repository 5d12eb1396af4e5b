WITH loaded AS (
    SELECT usage_id, tenant_id, user_id, role, valid_from, feature_id, date_id, used_at, duration_sec
    FROM ${usage_after_load}
    WHERE failure IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY usage_id ORDER BY used_at DESC, tenant_id, user_id, feature_id, duration_sec
    ) = 1
)
SELECT * FROM loaded
UNION ALL
SELECT usage_id, t.tenant_id, user_id, role, valid_from, feature_id, date_id, used_at, duration_sec
FROM fact_usage
LEFT JOIN dim_tenant t USING (tenant_sk)
LEFT JOIN dim_user USING (user_sk)
LEFT JOIN dim_feature USING (feature_sk)
WHERE usage_id NOT IN (SELECT usage_id FROM loaded)
