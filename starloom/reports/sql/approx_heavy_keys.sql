SELECT column_name, key_value, count(*) AS approx_rows, (SELECT count(*) FROM feature_usage) AS total_rows
FROM (
    SELECT unnest(['tenant_id', 'user_id', 'usage_id']) AS column_name,
        unnest([tenant_id, user_id, usage_id]) AS key_value
    FROM feature_usage
)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
HAVING count(*) * 1000 >= (SELECT count(*) FROM feature_usage)
