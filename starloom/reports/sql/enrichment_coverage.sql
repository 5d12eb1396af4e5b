SELECT count(*) AS total_tenants, count(*) FILTER (customer_name IS NOT NULL) AS tenants_with_customer FROM dim_tenant
