WITH recent AS (
    SELECT tenant_sk, user_id
    FROM fact_usage LEFT JOIN dim_user USING (user_sk)
    WHERE (SELECT max(used_at)::DATE FROM fact_usage) - used_at::DATE < 28
)
SELECT tenant_id, plan, account_owner,
    (SELECT count(DISTINCT user_id) FROM dim_user v WHERE v.tenant_id = t.tenant_id AND is_current) AS seats,
    (SELECT count(*) FROM recent r WHERE r.tenant_sk = t.tenant_sk) AS recent_events,
    (SELECT count(DISTINCT user_id) FROM recent r WHERE r.tenant_sk = t.tenant_sk) AS recent_users,
    (SELECT max(used_at) FROM fact_usage f WHERE f.tenant_sk = t.tenant_sk) AS last_used_at
FROM dim_tenant t
