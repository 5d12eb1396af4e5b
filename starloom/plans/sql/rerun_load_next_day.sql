WITH figures AS MATERIALIZED ${figures_after_load}
SELECT 1 AS run_number, ${load_day} AS batch_date, * FROM figures
UNION ALL
SELECT 2, ${load_day} + 1, * REPLACE (0 AS versions_opened) FROM figures
