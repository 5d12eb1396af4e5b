-- Everything but the keys of new versions, which are free to choose.
WITH winners AS (
    SELECT w.*, outcome FROM ${dedup_users} w JOIN ${detect_user_changes} USING (user_id)
    WHERE batch_date = ${load_day} AND outcome <> 'unknown_tenant'
)
SELECT v.user_id, valid_from, user_sk AS stored_sk, v.tenant_id, v.email, v.role,
    CASE WHEN v.scd_hash = w.scd_hash AND v.created_at IS NULL THEN w.created_at ELSE v.created_at END AS created_at,
    list_max([v.last_login_at, CASE WHEN v.scd_hash = w.scd_hash THEN w.last_login_at END]) AS last_login_at,
    CASE WHEN v.scd_hash <> w.scd_hash THEN batch_date - 1 ELSE valid_to END AS valid_to,
    coalesce(v.scd_hash = w.scd_hash, v.is_current) AS is_current,
    v.scd_hash
FROM dim_user v LEFT JOIN winners w ON w.user_id = CASE WHEN v.is_current THEN v.user_id END
UNION ALL
SELECT user_id, batch_date, NULL, tenant_id, email, role, created_at, last_login_at, NULL, true, scd_hash
FROM winners WHERE outcome <> 'unchanged'
