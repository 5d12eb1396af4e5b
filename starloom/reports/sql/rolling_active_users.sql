WITH visits AS (SELECT DISTINCT user_id, event_day AS visited FROM ${user_facts}),
days AS (SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS event_day FROM visits)
SELECT event_day,
    count(DISTINCT user_id) FILTER (visited = event_day) AS users_1d,
    count(DISTINCT user_id) FILTER (visited > event_day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM days LEFT JOIN visits ON visited BETWEEN event_day - 27 AND event_day
GROUP BY ALL
