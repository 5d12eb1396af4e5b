SELECT date_id, tenant_sk, count(*) AS usage_events, sum(duration_sec)::BIGINT AS total_duration_sec,
    coalesce(any_value(earlier), 0) AS events_before
FROM ${stream_fact_upsert}
LEFT JOIN (SELECT date_id, tenant_sk, count(*) AS earlier FROM fact_usage GROUP BY ALL) USING (date_id, tenant_sk)
GROUP BY date_id, tenant_sk
