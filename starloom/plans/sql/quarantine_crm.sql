WITH accounts AS ${ranked_accounts}
SELECT 'NULL_TENANT_ID' AS reject_reason, 'error' AS reject_severity, tenant_key AS record_pk, NULL::BIGINT AS rn,
    customer_name, customer_type
FROM accounts WHERE tenant_key IS NULL
UNION ALL
SELECT 'DUPLICATE_TENANT_ID_IN_CUSTOMERS', 'warn', tenant_key, rn, customer_name, customer_type
FROM accounts WHERE tenant_key IS NOT NULL AND rn > 1
UNION ALL
SELECT 'CUSTOMER_FOR_UNKNOWN_TENANT', 'warn', tenant_key, NULL, customer_name, customer_type
FROM accounts
WHERE tenant_key IS NOT NULL AND NOT EXISTS (
    FROM tenant_exports t WHERE t.tenant_id = tenant_key AND batch_date = (SELECT max(batch_date) FROM tenant_exports)
)
