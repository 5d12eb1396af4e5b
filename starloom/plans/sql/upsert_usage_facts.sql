WITH written AS (
    SELECT usage_id, tenant_sk, user_sk, feature_sk, date_id, used_at, duration_sec, batch_date AS last_batch
    FROM ${qualifying_usage}
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY batch_date DESC, rn) = 1
)
SELECT * FROM written
UNION ALL
SELECT *, NULL FROM fact_usage ANTI JOIN written USING (usage_id)
