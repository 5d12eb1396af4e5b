SELECT customer_type, count(*) AS usage_events, row_number() OVER (ORDER BY count(*) DESC, customer_type) AS position
FROM fact_usage JOIN dim_tenant USING (tenant_sk)
GROUP BY customer_type
