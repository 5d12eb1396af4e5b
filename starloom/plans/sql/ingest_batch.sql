WITH files AS (
    SELECT *, object_key IN (SELECT object_key FROM ${unprocessed_files}) AS pending
    FROM ${routed_files} JOIN ${checked_files} USING (object_key)
),
judged AS (
    SELECT *, min(relative_path) FILTER (pending AND NOT is_valid) OVER (PARTITION BY site, batch_date) AS breaks_at
    FROM files
)
SELECT object_key, site, batch_date,
    CASE WHEN NOT pending THEN 'skipped' WHEN relative_path = breaks_at THEN 'failed'
         WHEN relative_path > breaks_at THEN 'blocked' ELSE 'loaded' END AS status,
    CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded
FROM judged
