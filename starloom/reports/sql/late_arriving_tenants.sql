SELECT tenant_id, min(batch_date) AS first_seen, exported_on, (exported_on - first_seen)::INT AS wait_days,
    count(*) AS waiting_rows
FROM feature_usage
ANTI JOIN dim_tenant USING (tenant_id)
LEFT JOIN (SELECT tenant_id, min(batch_date) AS exported_on FROM tenant_exports GROUP BY ALL) USING (tenant_id)
WHERE tenant_id IS NOT NULL AND batch_date < coalesce(exported_on, 'infinity')
GROUP BY tenant_id, exported_on
