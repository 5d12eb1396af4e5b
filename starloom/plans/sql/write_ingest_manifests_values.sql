-- Everything but the run ids, which are random.
SELECT object_key AS s3_key, site, batch_date,
    row_number() OVER (PARTITION BY site, batch_date ORDER BY object_key)::INT AS position, relative_path,
    greatest(len(lines) - (lines[-1] = '')::INT - 1, 0) AS rows_loaded_estimate, sha256(content) AS sha256
FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS lines FROM ${routed_files}) f
ANTI JOIN (SELECT site, batch_date FROM ${located_objects} WHERE area = 'manifests') USING (site, batch_date)
