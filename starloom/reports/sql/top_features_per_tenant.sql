SELECT tenant_id, row_number() OVER (tenant ORDER BY count(*) DESC, feature_id)::INT AS position, feature_id,
    count(*) AS usage_events, sum(duration_sec)::BIGINT AS total_duration_sec,
    count(*) / sum(count(*)) OVER tenant AS event_share
FROM fact_usage JOIN dim_tenant USING (tenant_sk) JOIN dim_feature USING (feature_sk)
GROUP BY tenant_id, feature_id
WINDOW tenant AS (PARTITION BY tenant_id)
QUALIFY position <= 3
