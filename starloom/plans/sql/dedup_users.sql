SELECT batch_date, user_id, tenant_id, email, role, created_at, last_login_at,
    md5(concat(tenant_id, '|', email, '|', role)) AS scd_hash, copies
FROM (SELECT * REPLACE (CASE WHEN role <> '' THEN role ELSE 'unknown' END AS role) FROM ${ranked_users} WHERE rn = 1)
