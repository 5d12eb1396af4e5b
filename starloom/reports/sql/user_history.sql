SELECT user_id, valid_from, rank() OVER (PARTITION BY user_id ORDER BY valid_from)::INT AS version_number,
    tenant_id, email, role, valid_to, is_current
FROM dim_user
