SELECT source_table, reject_reason, record_pk, count(DISTINCT run_id) AS runs, count(*) AS records,
    min(batch_date) AS first_batch, max(batch_date) AS last_batch,
    bool_or(run_id IN (SELECT run_id FROM etl_runs WHERE status = 'success' ORDER BY started_at DESC, run_id LIMIT 1))
        AS still_open
FROM rejected_rows JOIN etl_runs USING (run_id)
WHERE record_pk <> '(null)'
GROUP BY source_table, reject_reason, record_pk
HAVING runs > 1
