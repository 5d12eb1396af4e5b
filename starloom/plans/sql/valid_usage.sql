-- Staged usage without faults of its own, with a number that tells identical rows apart.
SELECT *, row_number() OVER () AS row_id, strftime(used_at, '%Y%m%d')::INT AS date_id
FROM feature_usage
WHERE usage_id IS NOT NULL AND tenant_id IS NOT NULL AND user_id IS NOT NULL
    AND feature_id <> '' AND used_at IS NOT NULL AND duration_sec >= 0
