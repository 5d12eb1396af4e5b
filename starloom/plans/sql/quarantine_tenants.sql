SELECT batch_date, 'NULL_TENANT_ID' AS reject_reason, 'error' AS reject_severity, tenant_id AS record_pk,
    NULL::BIGINT AS rn, name, plan, region, created_at
FROM tenant_exports WHERE tenant_id IS NULL
UNION ALL
SELECT batch_date, 'DUPLICATE_TENANT_ID', 'warn', tenant_id, rn, name, plan, region, created_at
FROM ${ranked_tenants} WHERE rn > 1
