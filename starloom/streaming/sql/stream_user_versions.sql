WITH starts AS (
    SELECT * FROM ${dedup_users}
    QUALIFY scd_hash IS DISTINCT FROM lag(scd_hash) OVER (PARTITION BY user_id ORDER BY batch_date)
)
SELECT user_id, batch_date AS valid_from, tenant_id, email, role,
    lead(batch_date) OVER (PARTITION BY user_id ORDER BY batch_date) - 1 AS valid_to,
    valid_to IS NULL AS is_current, scd_hash
FROM starts
