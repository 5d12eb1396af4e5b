-- The usage rows in the payloads of failed lookups.
WITH payloads AS (
    SELECT try_cast(record_payload AS JSON) AS p
    FROM rejected_rows
    WHERE source_table = 'staging.feature_usage' AND starts_with(reject_reason, 'FK_')
)
SELECT p ->> 'usage_id' AS usage_id, p ->> 'tenant_id' AS tenant_id, p ->> 'user_id' AS user_id,
    p ->> 'feature_id' AS feature_id, try_cast(p ->> 'used_at' AS TIMESTAMP) AS used_at,
    try_cast(regexp_extract(p ->> 'duration_sec', '^[+-]?\d+$$') AS INT) AS duration_sec
FROM payloads
