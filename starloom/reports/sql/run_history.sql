SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id) AS position, * EXCLUDE (run_id) FROM etl_runs
