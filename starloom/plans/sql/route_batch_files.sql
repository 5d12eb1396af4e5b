SELECT o.object_key, o.site, o.batch_date, o.relative_path, target_table, load_mode, strlen(o.content) AS size_bytes,
    count(target_table) OVER (PARTITION BY o.site, o.batch_date) AS folder_routed
FROM ${located_objects} o LEFT JOIN ${routed_files} USING (object_key)
WHERE o.area = 'incoming' AND o.object_key ILIKE '%.csv'
