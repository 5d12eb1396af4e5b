SELECT batch_date, source_table, reject_reason, reject_severity, count(DISTINCT run_id) AS runs, count(*) AS records
FROM rejected_rows JOIN etl_runs USING (run_id)
GROUP BY ALL
