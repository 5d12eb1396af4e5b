-- CRM rows with their parsed key and date, ranked among the accounts of their tenant.
WITH parsed AS (
    SELECT *,
        translate(tenant_id, '{}-', '') AS digits,
        CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN digits::UUID::VARCHAR END AS tenant_key,
        CASE WHEN regexp_full_match(contract_start_date, '\d{4}-\d\d-\d\d') AND contract_start_date >= '0001'
            THEN try_cast(contract_start_date AS DATE) END AS start_date
    FROM crm_customers
)
SELECT *, row_number() OVER (
    PARTITION BY tenant_key
    ORDER BY customer_name, customer_type, country, industry, contract_start_date, account_owner, loaded_at
) AS rn
FROM parsed
