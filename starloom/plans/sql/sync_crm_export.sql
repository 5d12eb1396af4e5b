SELECT a.tenant_id AS source_key, tenant_key AS tenant_id, customer_name, customer_type, country, industry,
    start_date AS contract_start_date, account_owner, loaded_at,
    a.tenant_id IS NOT NULL AND tenant_key IS NULL AS bad_key,
    a.contract_start_date IS NOT NULL AND start_date IS NULL AS bad_date
FROM ${ranked_accounts} a
