WITH fates AS (
    SELECT batch_date,
        CASE WHEN usage_id IS NULL OR tenant_id IS NULL OR user_id IS NULL OR coalesce(feature_id, '') = ''
                OR used_at IS NULL THEN 'invalid'
             WHEN duration_sec IS NULL THEN 'null_duration'
             WHEN duration_sec < 0 THEN 'negative_duration' END AS fate
    FROM feature_usage
    UNION ALL
    SELECT batch_date,
        CASE WHEN tenant_sk IS NULL THEN 'unknown_tenant'
             WHEN feature_sk IS NULL THEN 'unknown_feature'
             WHEN user_sk IS NULL THEN 'no_user_version' END
    FROM ${keyed_usage}
    UNION ALL
    SELECT batch_date, CASE WHEN rn = 1 THEN 'loaded' ELSE 'superseded' END FROM ${qualifying_usage}
)
SELECT batch_date, fate, count(*) AS row_count FROM fates WHERE fate IS NOT NULL GROUP BY ALL
