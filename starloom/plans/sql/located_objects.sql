-- Landing objects that lie in a batch folder, with the parts of their key.
SELECT object_key, content, parts[1] AS site, parts[2] AS area,
    try_cast(parts[3][12:] AS DATE) AS batch_date, array_to_string(parts[4:], '/') AS relative_path
FROM (SELECT *, string_split(object_key, '/') AS parts FROM landing_files)
WHERE len(parts) > 3 AND regexp_full_match(parts[3], 'batch_date=\d{4}-\d\d-\d\d') AND batch_date IS NOT NULL
