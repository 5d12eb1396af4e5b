SELECT *, count(*) OVER event AS copies
FROM feature_usage
WHERE usage_id IS NOT NULL
WINDOW event AS (PARTITION BY usage_id)
QUALIFY row_number() OVER (event ORDER BY used_at DESC, tenant_id, user_id, feature_id, duration_sec, batch_date) = 1
