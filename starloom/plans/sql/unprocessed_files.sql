WITH listed AS ${listed_files}
SELECT object_key, sha256(content) AS sha256,
    CASE WHEN object_key IN (SELECT s3_key FROM listed) THEN 'changed' ELSE 'new' END AS reason
FROM ${routed_files} f
WHERE NOT EXISTS (FROM listed WHERE s3_key = f.object_key AND listed.sha256 = sha256(f.content))
