SELECT v.role AS role_then,
    (SELECT c.role FROM dim_user c WHERE c.user_id = v.user_id AND c.is_current ORDER BY c.valid_from DESC LIMIT 1)
        AS role_now,
    count(*) AS usage_events, count(DISTINCT user_id) AS users, sum(duration_sec)::BIGINT AS total_duration_sec
FROM fact_usage JOIN dim_user v USING (user_sk)
GROUP BY 1, 2
