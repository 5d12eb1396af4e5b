-- Incoming files that have a route, with the kinds of their fields.
SELECT *
FROM ${located_objects}
JOIN (VALUES
    ('full/features.csv', 'staging.feature', 'FULL', ['text', 'text', 'text', 'time']),
    ('full/tenants.csv', 'staging.tenant', 'FULL', ['id', 'text', 'text', 'text', 'time']),
    ('full/users.csv', 'staging.user', 'FULL', ['id', 'id', 'text', 'text', 'time', 'time']),
    ('incremental/feature_usage.csv', 'staging.feature_usage', 'APPEND', ['id', 'id', 'id', 'text', 'time', 'int'])
) AS routes (relative_path, target_table, load_mode, kinds) USING (relative_path)
WHERE area = 'incoming'
