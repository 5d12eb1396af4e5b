WITH in_force AS (
    SELECT as_of, tenant_id, valid_from
    FROM (SELECT DISTINCT batch_date AS as_of FROM etl_runs)
    JOIN dim_user ON as_of BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY as_of, user_id ORDER BY valid_from DESC) = 1
)
SELECT as_of, tenant_id, count(*) AS seats, count(*) FILTER (valid_from = as_of) AS versions_started
FROM in_force GROUP BY ALL
