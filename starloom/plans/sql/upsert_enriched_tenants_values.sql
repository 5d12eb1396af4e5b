-- Everything but the keys of new tenants, which are free to choose.
WITH listed AS (
    SELECT * FROM ${ranked_tenants} WHERE rn = 1 AND batch_date = (SELECT max(batch_date) FROM tenant_exports)
)
SELECT l.tenant_id, tenant_sk AS stored_sk, l.name, l.plan, l.region, l.created_at,
    a.customer_name, a.customer_type, a.country, a.industry, a.start_date AS contract_start_date, a.account_owner,
    CASE WHEN tenant_sk IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM listed l
LEFT JOIN dim_tenant d ON d.tenant_id = l.tenant_id
LEFT JOIN ${ranked_accounts} a ON a.tenant_key = l.tenant_id AND a.rn = 1
UNION ALL BY NAME
SELECT * EXCLUDE (tenant_sk, updated_at), tenant_sk AS stored_sk, 'kept' AS action
FROM dim_tenant ANTI JOIN listed USING (tenant_id)
