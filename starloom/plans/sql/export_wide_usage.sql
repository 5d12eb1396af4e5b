SELECT usage_id, date_id, used_at, duration_sec, t.tenant_id, plan, region, customer_type, user_id, role,
    feature_id, category,
    isoyear(used_at)::INT AS iso_year, week(used_at)::INT AS iso_week, isodow(used_at) > 5 AS is_weekend
FROM fact_usage
LEFT JOIN dim_tenant t USING (tenant_sk)
LEFT JOIN dim_user USING (user_sk)
LEFT JOIN dim_feature USING (feature_sk)
