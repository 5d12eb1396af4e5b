-- Everything but the payloads, whose JSON layout is free.
SELECT 'staging.customer' AS source_table, reject_reason, reject_severity, record_pk
FROM ${quarantine_crm} WHERE reject_reason <> 'CUSTOMER_FOR_UNKNOWN_TENANT'
UNION ALL
SELECT 'staging.customer', 'CUSTOMER_FOR_UNKNOWN_TENANT', 'warn', tenant_key
FROM ${ranked_accounts}
ANTI JOIN (SELECT tenant_id AS tenant_key FROM tenant_exports WHERE batch_date = ${load_day}) USING (tenant_key)
WHERE tenant_key IS NOT NULL
UNION ALL
SELECT 'staging.tenant', reject_reason, reject_severity, record_pk
FROM ${quarantine_tenants} WHERE batch_date = ${load_day}
UNION ALL
SELECT 'staging.user', reject_reason, reject_severity, record_pk FROM ${quarantine_users} WHERE batch_date = ${load_day}
UNION ALL
SELECT 'staging.feature_usage', reject_reason, reject_severity, record_pk FROM ${quarantine_usage}
UNION ALL
SELECT 'staging.feature_usage', failure, 'error', usage_id FROM ${usage_after_load} WHERE failure IS NOT NULL
