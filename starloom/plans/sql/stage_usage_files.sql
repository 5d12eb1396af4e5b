SELECT site, batch_date, fields[1] AS usage_id, fields[2] AS tenant_id, fields[3] AS user_id, fields[4] AS feature_id,
    try_cast(fields[5] AS TIMESTAMP) AS used_at, try_cast(fields[6] AS INT) AS duration_sec
FROM ${routed_files} JOIN ${checked_files} USING (object_key) JOIN ${csv_records} USING (object_key)
WHERE is_valid AND target_table = 'staging.feature_usage'
