-- The findings by which files load: a quote that the header leaves open also spoils a file.
SELECT object_key, records, is_valid AND (len(content) - len(replace(content, '"', ''))) % 2 = 0 AS is_valid
FROM ${validate_csv_files} JOIN landing_files USING (object_key)
