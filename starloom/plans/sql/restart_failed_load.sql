SELECT 1 AS attempt, 'failed' AS status,
    (SELECT count(*) FROM dim_tenant) AS tenants,
    (SELECT count(*) FROM dim_user) AS user_versions,
    count(*) AS facts,
    coalesce(sum(duration_sec), 0)::BIGINT AS total_duration_sec
FROM fact_usage
UNION ALL
SELECT 2, 'success', tenants, user_versions, facts, total_duration_sec FROM ${figures_after_load}
