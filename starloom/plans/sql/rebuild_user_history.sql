-- Within a run of one hash, a row's number among the user's rows and among those with that hash rise in step.
WITH sightings AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY batch_date)
            - row_number() OVER (PARTITION BY user_id, scd_hash ORDER BY batch_date) AS run
    FROM ${dedup_users} w
    WHERE tenant_id IS NULL
        OR EXISTS (FROM tenant_exports t WHERE t.tenant_id = w.tenant_id AND t.batch_date <= w.batch_date)
)
SELECT user_id, min(batch_date) AS valid_from,
    first(tenant_id ORDER BY batch_date) AS tenant_id,
    first(email ORDER BY batch_date) AS email,
    first(role ORDER BY batch_date) AS role,
    any_value(created_at ORDER BY batch_date) AS created_at,
    max(last_login_at) AS last_login_at,
    lead(min(batch_date)) OVER history - 1 AS valid_to,
    lead(min(batch_date)) OVER history IS NULL AS is_current,
    scd_hash
FROM sightings
GROUP BY user_id, scd_hash, run
WINDOW history AS (PARTITION BY user_id ORDER BY min(batch_date))
