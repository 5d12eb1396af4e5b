-- The sorted durations whose quantiles are estimated.
SELECT feature_sk, plan, list(duration_sec ORDER BY duration_sec) AS durations
FROM fact_usage JOIN dim_tenant USING (tenant_sk)
GROUP BY ALL
