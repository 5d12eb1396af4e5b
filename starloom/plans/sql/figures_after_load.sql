-- The sizes of the tables after the next load.
SELECT *
FROM (SELECT count(*) AS tenants FROM ${tenants_after_load})
POSITIONAL JOIN (
    SELECT count(*) AS user_versions,
        count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (stored_sk IS NULL) AS versions_opened
    FROM ${merge_user_versions_values}
)
POSITIONAL JOIN (
    SELECT count(*) AS facts, coalesce(sum(duration_sec), 0)::BIGINT AS total_duration_sec FROM ${load_warehouse}
)
