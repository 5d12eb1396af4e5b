SELECT date_id, count(*) AS usage_events, sum(duration_sec)::BIGINT AS total_duration_sec
FROM ${load_warehouse}
GROUP BY ALL
