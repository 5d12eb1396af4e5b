-- Exported users, ranked among the copies in their batch.
SELECT *,
    row_number() OVER (copies ORDER BY last_login_at DESC, created_at DESC, tenant_id, email, role) AS rn,
    count(*) OVER copies AS copies
FROM user_exports
WHERE user_id IS NOT NULL
WINDOW copies AS (PARTITION BY batch_date, user_id)
