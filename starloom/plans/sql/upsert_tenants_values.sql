-- Everything but the keys of new tenants, which are free to choose.
WITH listed AS (
    SELECT * FROM ${ranked_tenants} WHERE rn = 1 QUALIFY batch_date = max(batch_date) OVER (PARTITION BY tenant_id)
)
SELECT tenant_id, tenant_sk AS stored_sk, l.name, l.plan, l.region, l.created_at, batch_date AS last_batch,
    CASE WHEN tenant_sk IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM listed l LEFT JOIN dim_tenant USING (tenant_id)
UNION ALL
SELECT tenant_id, tenant_sk, name, plan, region, created_at, NULL, 'kept'
FROM dim_tenant ANTI JOIN listed USING (tenant_id)
