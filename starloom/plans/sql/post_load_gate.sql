SELECT batch_date,
    (SELECT count(*) FROM dim_tenant) AS tenants,
    coalesce(events, 0) AS usage_events,
    records AS reject_records,
    CASE WHEN NOT EXISTS (FROM dim_tenant) THEN 'no_tenants' WHEN events IS NULL THEN 'no_facts' END AS failure,
    EXISTS (FROM dim_tenant) AND events IS NOT NULL AS passed
FROM (
    SELECT batch_date, count(reject_reason) AS records FROM etl_runs LEFT JOIN rejected_rows USING (run_id) GROUP BY ALL
)
LEFT JOIN (SELECT date_id, count(*) AS events FROM fact_usage GROUP BY ALL)
    ON date_id = strftime(batch_date, '%Y%m%d')::INT
