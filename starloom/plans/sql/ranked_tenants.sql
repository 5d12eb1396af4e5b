-- Exported tenants, ranked among the copies in their batch.
SELECT *, row_number() OVER (PARTITION BY batch_date, tenant_id ORDER BY created_at DESC, name, plan, region) AS rn
FROM tenant_exports
WHERE tenant_id IS NOT NULL
