SELECT date_id, count(*) AS usage_events FROM fact_usage GROUP BY ALL
