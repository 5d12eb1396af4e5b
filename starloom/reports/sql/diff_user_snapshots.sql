WITH batches AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS n FROM (SELECT DISTINCT batch_date FROM user_exports)
),
states AS (
    SELECT n, user_id, concat(tenant_id) AS tenant, concat(email) AS email, role
    FROM ${dedup_users} JOIN batches USING (batch_date)
),
compared AS (
    SELECT coalesce(b.n, a.n + 1) AS n, coalesce(b.user_id, a.user_id) AS user_id,
        CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        coalesce(a.tenant <> b.tenant, false) AS tenant_changed,
        coalesce(a.email <> b.email, false) AS email_changed,
        coalesce(a.role <> b.role, false) AS role_changed
    FROM states a FULL JOIN states b ON b.user_id = a.user_id AND b.n = a.n + 1
)
SELECT batch_date, compared.* EXCLUDE (n)
FROM compared JOIN batches USING (n)
WHERE n > 1 AND (change_type <> 'changed' OR tenant_changed OR email_changed OR role_changed)
