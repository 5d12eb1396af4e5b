-- Valid usage with its user version after the next load, and the first lookup that fails then.
SELECT e.*, v.role, v.valid_from,
    CASE
        WHEN e.tenant_id NOT IN ${tenants_after_load} THEN 'FK_TENANT_NOT_FOUND'
        WHEN e.feature_id NOT IN (SELECT feature_id FROM dim_feature) THEN 'FK_FEATURE_NOT_FOUND'
        WHEN v.user_id IS NULL THEN 'FK_USER_NOT_FOUND_OR_NO_SCD2_MATCH'
    END AS failure
FROM ${valid_usage} e
LEFT JOIN ${merge_user_versions_values} v
    ON v.user_id = e.user_id AND e.used_at::DATE BETWEEN v.valid_from AND coalesce(v.valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY v.valid_from DESC) = 1
