SELECT t.tenant_id AS event_tenant_id, v.tenant_id AS user_tenant_id, count(*) AS usage_events,
    count(DISTINCT user_id) AS users, min(used_at) AS first_used_at, max(used_at) AS last_used_at
FROM fact_usage JOIN dim_tenant t USING (tenant_sk) JOIN dim_user v USING (user_sk)
WHERE t.tenant_id <> v.tenant_id
GROUP BY ALL
