WITH tenants AS (
    SELECT l.tenant_id, name, plan, region, created_at,
        customer_name, customer_type, country, industry, start_date, account_owner
    FROM ${ranked_tenants} l LEFT JOIN ${ranked_accounts} a ON a.tenant_key = l.tenant_id AND a.rn = 1
    WHERE l.rn = 1 AND batch_date = ${load_day}
    EXCEPT
    SELECT * EXCLUDE (tenant_sk, updated_at) FROM dim_tenant
),
versions AS (
    SELECT user_id, valid_from, created_at, last_login_at, valid_to, is_current FROM ${merge_user_versions_values}
    EXCEPT
    SELECT user_id, valid_from, created_at, last_login_at, valid_to, is_current FROM dim_user
),
facts AS (
    SELECT * FROM ${load_warehouse}
    EXCEPT
    SELECT usage_id, t.tenant_id, user_id, role, valid_from, feature_id, date_id, used_at, duration_sec
    FROM fact_usage
    LEFT JOIN dim_tenant t USING (tenant_sk)
    LEFT JOIN dim_user USING (user_sk)
    LEFT JOIN dim_feature USING (feature_sk)
),
sizes AS (
    SELECT
        unnest(['dw.dim_tenant', 'dw.dim_user', 'dw.fact_feature_usage']) AS table_name,
        unnest([f.tenants, f.user_versions, f.facts]) AS afterwards,
        unnest([(SELECT count(*) FROM dim_tenant), (SELECT count(*) FROM dim_user), (SELECT count(*) FROM fact_usage)])
            AS stored,
        unnest([(SELECT count(*) FROM tenants), (SELECT count(*) FROM versions), (SELECT count(*) FROM facts)])
            AS different
    FROM ${figures_after_load} f
)
SELECT table_name, afterwards - stored AS inserted, different - inserted AS altered, afterwards - different AS unchanged
FROM sizes
