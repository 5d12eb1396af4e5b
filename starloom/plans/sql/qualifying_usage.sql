-- Usage that the stored dimensions resolve, ranked among the qualifying copies of its event.
SELECT *, row_number() OVER (
    PARTITION BY usage_id ORDER BY used_at DESC, tenant_id, user_id, feature_id, duration_sec, batch_date
) AS rn
FROM ${keyed_usage}
WHERE tenant_sk IS NOT NULL AND feature_sk IS NOT NULL AND user_sk IS NOT NULL
