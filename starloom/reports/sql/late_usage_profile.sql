WITH firsts AS (
    SELECT used_at::DATE AS event_day, batch_date
    FROM feature_usage
    WHERE usage_id IS NOT NULL AND used_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY batch_date, used_at) = 1
)
SELECT event_day, batch_date, (batch_date - event_day)::INT AS lag_days, count(*) AS usage_events, completeness
FROM (SELECT *, cume_dist() OVER (PARTITION BY event_day ORDER BY batch_date) AS completeness FROM firsts)
GROUP BY ALL
