SELECT usage_id, f.user_sk AS old_user_sk, arg_max(v.user_sk, v.valid_from) AS new_user_sk,
    CASE WHEN new_user_sk IS NOT NULL THEN 'rekeyed'
         WHEN owner.user_id IS NULL THEN 'dangling'
         ELSE 'uncovered' END AS outcome
FROM fact_usage f
LEFT JOIN dim_user owner ON owner.user_sk = f.user_sk
LEFT JOIN dim_user v
    ON v.user_id = owner.user_id AND used_at::DATE BETWEEN v.valid_from AND coalesce(v.valid_to, 'infinity')
GROUP BY usage_id, f.user_sk, owner.user_id
HAVING new_user_sk IS DISTINCT FROM old_user_sk
