WITH first_day AS (SELECT min(batch_date) FROM user_exports),
tenants AS (SELECT tenant_id FROM tenant_exports WHERE batch_date = (FROM first_day)),
users AS (
    SELECT user_id FROM ${dedup_users}
    WHERE batch_date = (FROM first_day) AND (tenant_id IS NULL OR tenant_id IN (FROM tenants))
),
facts AS (
    SELECT tenant_id FROM ${valid_usage}
    WHERE tenant_id IN (FROM tenants) AND user_id IN (FROM users)
        AND feature_id IN (SELECT feature_id FROM dim_feature) AND used_at::DATE >= (FROM first_day)
    QUALIFY row_number() OVER (
        PARTITION BY usage_id ORDER BY used_at DESC, tenant_id, user_id, feature_id, duration_sec
    ) = 1
)
SELECT customer_type, count(*) AS usage_events
FROM facts LEFT JOIN ${ranked_accounts} a ON a.tenant_key = facts.tenant_id AND a.rn = 1
GROUP BY ALL
