WITH winners AS (
    SELECT usage_id, tenant_sk, user_sk, feature_sk, date_id, used_at, duration_sec
    FROM ${qualifying_usage} WHERE rn = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM fact_usage ANTI JOIN winners USING (usage_id)
