WITH chances AS (
    SELECT tenant_sk, plan, unnest((SELECT list(feature_sk) FROM dim_feature)) AS feature_sk FROM dim_tenant
)
SELECT feature_id, plan, count(DISTINCT tenant_sk) AS tenants,
    count(DISTINCT tenant_sk) FILTER (used_at >= coalesce(introduced_at, used_at)) AS adopters,
    adopters / tenants AS adoption,
    count(*) FILTER (used_at < introduced_at) AS early_events
FROM chances JOIN dim_feature USING (feature_sk) LEFT JOIN fact_usage USING (tenant_sk, feature_sk)
GROUP BY feature_id, plan
