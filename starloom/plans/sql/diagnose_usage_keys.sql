SELECT
    CASE WHEN tenant_sk IS NULL THEN 'FK_TENANT_NOT_FOUND'
         WHEN feature_sk IS NULL THEN 'FK_FEATURE_NOT_FOUND'
         WHEN user_sk IS NULL THEN 'FK_USER_NOT_FOUND_OR_NO_SCD2_MATCH'
         WHEN NOT in_calendar THEN 'FK_DATE_NOT_FOUND' END AS reject_reason,
    'error' AS reject_severity, usage_id AS record_pk, used_at, tenant_sk, feature_sk, user_sk,
    CASE WHEN in_calendar THEN date_id END AS date_exists
FROM (SELECT *, used_at::DATE <= (SELECT max(batch_date) FROM feature_usage) AS in_calendar FROM ${keyed_usage})
WHERE reject_reason IS NOT NULL
