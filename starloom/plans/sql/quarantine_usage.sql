WITH offences AS (
    SELECT *, 'DUPLICATE_USAGE_ID' AS reason, row_number() OVER (
        PARTITION BY usage_id ORDER BY used_at DESC, tenant_id, user_id, feature_id, duration_sec, batch_date
    ) AS rn
    FROM feature_usage WHERE usage_id IS NOT NULL QUALIFY rn > 1
    UNION ALL
    SELECT *, 'INVALID_FACT_BASIC', NULL FROM feature_usage
    WHERE usage_id IS NULL OR tenant_id IS NULL OR user_id IS NULL OR coalesce(feature_id, '') = '' OR used_at IS NULL
    UNION ALL
    SELECT *, 'NEGATIVE_DURATION', NULL FROM feature_usage WHERE duration_sec < 0
    UNION ALL
    SELECT *, 'UNKNOWN_FEATURE_ID', NULL FROM feature_usage ANTI JOIN dim_feature USING (feature_id)
    WHERE usage_id IS NOT NULL AND feature_id <> ''
)
SELECT reason AS reject_reason, CASE WHEN rn IS NULL THEN 'error' ELSE 'warn' END AS reject_severity,
    coalesce(usage_id, '(null)') AS record_pk, rn, tenant_id, user_id, feature_id, used_at, duration_sec, batch_date
FROM offences
