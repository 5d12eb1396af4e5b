SELECT manifest_key, position, relative_path,
    CASE WHEN sha256(archived.content) = e.sha256 THEN 'ok'
         WHEN archived.object_key IS NOT NULL THEN 'damaged'
         WHEN s3_key IN (SELECT object_key FROM landing_files) THEN 'not_moved'
         ELSE 'lost' END AS status
FROM ${listed_files} e
LEFT JOIN landing_files archived
    ON archived.object_key = regexp_replace(manifest_key[:-6], '/manifests/', '/archive/') || '/' || relative_path
