WITH days AS (SELECT generate_series(min(used_at)::DATE + 28, max(used_at)::DATE, INTERVAL 1 DAY) FROM fact_usage),
grid AS (SELECT feature_sk, unnest((FROM days))::DATE AS event_day FROM (SELECT DISTINCT feature_sk FROM fact_usage)),
counts AS (
    SELECT feature_sk, event_day, count(*) FILTER (used_at::DATE = event_day) AS usage_events,
        count(*) FILTER (event_day - used_at::DATE IN (7, 14, 21, 28)) / 4 AS baseline
    FROM grid JOIN fact_usage USING (feature_sk)
    GROUP BY ALL
)
SELECT *, CASE WHEN usage_events < baseline THEN 'drop' ELSE 'spike' END AS alert
FROM counts
WHERE usage_events NOT BETWEEN baseline / 2 AND baseline * 2
