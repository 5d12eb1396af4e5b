WITH events AS (
    SELECT *, epoch_us(used_at) - lag(epoch_us(used_at)) OVER (PARTITION BY user_id ORDER BY used_at) AS pause
    FROM ${user_facts}
)
SELECT user_id, min(used_at) AS started_at, max(used_at) AS ended_at, count(*) AS usage_events,
    count(DISTINCT feature_sk) AS features, sum(duration_sec)::BIGINT AS total_duration_sec
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY used_at) AS breaks FROM events)
GROUP BY user_id, breaks
