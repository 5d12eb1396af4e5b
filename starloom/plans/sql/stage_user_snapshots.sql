WITH newest AS (
    SELECT * FROM ${routed_files} JOIN ${checked_files} USING (object_key)
    WHERE is_valid AND target_table = 'staging.user'
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY site)
)
SELECT site, batch_date, fields[1] AS user_id, fields[2] AS tenant_id, fields[3] AS email, fields[4] AS role,
    try_cast(fields[5] AS TIMESTAMP) AS created_at, try_cast(fields[6] AS TIMESTAMP) AS last_login_at
FROM newest JOIN ${csv_records} USING (object_key)
