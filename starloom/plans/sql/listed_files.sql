-- The entries of all readable manifests.
WITH lists AS (
    SELECT object_key AS manifest_key,
        CASE WHEN json_valid(content) THEN json_extract(content, '$$.files[*]') END AS files
    FROM ${located_objects}
    WHERE area = 'manifests' AND regexp_full_match(relative_path, 'run_id=[^/]+\.json')
)
SELECT manifest_key, position::INT AS position,
    entry ->> 's3_key' AS s3_key, entry ->> 'relative_path' AS relative_path, entry ->> 'sha256' AS sha256
FROM (SELECT manifest_key, unnest(files) AS entry, generate_subscripts(files, 1) AS position FROM lists)
