-- What the user sketches estimate.
SELECT feature_sk, grain, date_trunc(grain, event_day)::DATE AS period_start, count(*) AS usage_events,
    count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ${user_facts})
GROUP BY ALL
