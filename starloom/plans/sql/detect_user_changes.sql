WITH open_versions AS (SELECT user_id, scd_hash FROM dim_user WHERE is_current)
SELECT user_id, scd_hash,
    CASE WHEN tenant_id IS NOT NULL AND tenant_id NOT IN ${tenants_after_load} THEN 'unknown_tenant'
         WHEN user_id NOT IN (SELECT user_id FROM open_versions) THEN 'new'
         WHEN EXISTS (FROM open_versions v WHERE v.user_id = w.user_id AND v.scd_hash = w.scd_hash) THEN 'unchanged'
         ELSE 'changed' END AS outcome
FROM ${dedup_users} w
WHERE batch_date = ${load_day}
