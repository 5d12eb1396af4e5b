WITH accounts AS (
    SELECT DISTINCT customer_name, lower(regexp_replace(customer_name, '[^A-Za-z0-9]', '', 'g')) AS text
    FROM crm_customers c
    ANTI JOIN dim_tenant t ON lower(translate(t.tenant_id, '{}-', '')) = lower(translate(c.tenant_id, '{}-', ''))
),
candidates AS (
    SELECT tenant_id, name, lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS text
    FROM dim_tenant WHERE customer_name IS NULL
)
SELECT customer_name, tenant_id, name AS tenant_name, levenshtein(a.text, c.text)::INT AS distance
FROM accounts a JOIN candidates c ON levenshtein(a.text, c.text) <= 1
WHERE a.text <> '' AND c.text <> ''
