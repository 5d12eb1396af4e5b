SELECT grouping(customer_type, country, industry)::INT AS rolled_up, customer_type, country, industry,
    count(*) AS usage_events, sum(duration_sec)::BIGINT AS total_duration_sec, count(DISTINCT tenant_sk) AS tenants
FROM fact_usage JOIN dim_tenant USING (tenant_sk)
GROUP BY CUBE (customer_type, country, industry)
HAVING count(*) > 0
