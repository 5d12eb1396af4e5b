SELECT batch_date, 'NULL_USER_ID' AS reject_reason, 'error' AS reject_severity, user_id AS record_pk,
    NULL::BIGINT AS rn, tenant_id, email, role, created_at, last_login_at
FROM user_exports WHERE user_id IS NULL
UNION ALL
SELECT batch_date, 'DUPLICATE_USER_ID', 'warn', user_id, rn, tenant_id, email, role, created_at, last_login_at
FROM ${ranked_users} WHERE rn > 1
UNION ALL
SELECT batch_date, 'UNKNOWN_TENANT_ID', 'error', user_id, NULL, tenant_id, email, role, created_at, last_login_at
FROM user_exports
ANTI JOIN dim_tenant USING (tenant_id)
ANTI JOIN tenant_exports USING (tenant_id, batch_date)
WHERE user_id IS NOT NULL AND tenant_id IS NOT NULL
