-- The tenant ids in the dimension after the next load.
SELECT tenant_id FROM dim_tenant
UNION
SELECT tenant_id FROM tenant_exports WHERE batch_date = ${load_day} AND tenant_id IS NOT NULL
