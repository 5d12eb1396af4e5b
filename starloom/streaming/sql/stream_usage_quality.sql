WITH checked AS (
    SELECT batch_date,
        usage_id IS NULL OR tenant_id IS NULL OR user_id IS NULL OR coalesce(feature_id, '') = '' OR used_at IS NULL
            AS is_invalid,
        coalesce(duration_sec, 0) < 0 AS is_negative,
        usage_id IS NOT NULL AND coalesce(feature_id, '') <> '' AND feature_sk IS NULL AS is_unknown
    FROM feature_usage LEFT JOIN dim_feature USING (feature_id)
)
SELECT batch_date, count(*) AS row_count, count(*) FILTER (is_invalid) AS invalid_rows,
    count(*) FILTER (is_negative) AS negative_rows, count(*) FILTER (is_unknown) AS unknown_feature_rows,
    count(*) FILTER (NOT (is_invalid OR is_negative OR is_unknown)) AS clean_rows
FROM checked GROUP BY ALL
