WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_day)::DATE AS monday FROM ${user_facts}),
members AS (SELECT user_id, min(monday) AS cohort_week FROM weeks GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, cohort_users, count(*) AS active_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, monday, cohort_users
