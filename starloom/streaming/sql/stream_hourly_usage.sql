SELECT date_trunc('hour', used_at) AS hour_start, feature_id, count(*) AS usage_events,
    sum(duration_sec)::BIGINT AS total_duration_sec
FROM (SELECT DISTINCT * EXCLUDE (batch_date, row_id) FROM ${valid_usage})
GROUP BY ALL
