SELECT object_key, count(record_no) AS records, count(*) FILTER (is_bad) AS bad_records,
    min(record_no) FILTER (is_bad) AS first_bad_record, bad_records = 0 AS is_valid
FROM ${routed_files} LEFT JOIN ${csv_records} USING (object_key)
GROUP BY object_key
