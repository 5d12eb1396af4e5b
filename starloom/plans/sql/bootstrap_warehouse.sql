SELECT * FROM (VALUES
    ('staging', 'tenant', 0),
    ('staging', 'user', 0),
    ('staging', 'feature', 0),
    ('staging', 'feature_usage', 0),
    ('staging', 'customer', 0),
    ('dw', 'dim_tenant', (SELECT count(*) FROM dim_tenant)),
    ('dw', 'dim_user', (SELECT count(*) FROM dim_user)),
    ('dw', 'dim_feature', (SELECT count(*) FROM dim_feature)),
    ('dw', 'dim_date', 0),
    ('dw', 'fact_feature_usage', (SELECT count(*) FROM fact_usage)),
    ('dq', 'etl_run', (SELECT count(*) FROM etl_runs)),
    ('dq', 'audit_checks', 0),
    ('dq', 'rejected_rows', (SELECT count(*) FROM rejected_rows))
) AS counts (layer, table_name, row_count)
