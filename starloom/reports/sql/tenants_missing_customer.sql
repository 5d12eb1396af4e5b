SELECT tenant_id, name, plan FROM dim_tenant WHERE customer_name IS NULL
