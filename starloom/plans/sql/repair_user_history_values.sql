-- An answer can change only where a version starts or has just ended, so those days are looked up one by one.
WITH turns AS (
    SELECT user_id, valid_from AS day FROM dim_user
    UNION
    SELECT user_id, valid_to + 1 FROM dim_user WHERE valid_to IS NOT NULL
),
answers AS (
    SELECT t.user_id, day, v.user_sk AS stored_sk
    FROM turns t
    LEFT JOIN dim_user v ON v.user_id = t.user_id AND day BETWEEN valid_from AND coalesce(valid_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY t.user_id, day ORDER BY valid_from DESC, user_sk DESC) = 1
),
changes AS (FROM answers QUALIFY stored_sk IS DISTINCT FROM lag(stored_sk) OVER (PARTITION BY user_id ORDER BY day)),
runs AS (
    SELECT user_id, day AS valid_from, stored_sk, lead(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS valid_to
    FROM changes QUALIFY stored_sk IS NOT NULL
),
pointers AS (
    SELECT v.user_id, coalesce(r.valid_from, (SELECT min(valid_from) FROM runs WHERE stored_sk = f.user_sk)) AS start
    FROM fact_usage f
    JOIN dim_user v USING (user_sk)
    LEFT JOIN runs r
        ON r.user_id = v.user_id AND used_at::DATE BETWEEN r.valid_from AND coalesce(r.valid_to, 'infinity')
)
SELECT r.*, tenant_id, email, role, created_at, last_login_at, r.valid_to IS NULL AS is_current, scd_hash,
    (SELECT count(*) FROM pointers p WHERE p.user_id = r.user_id AND start = r.valid_from) AS usage_events
FROM runs r JOIN dim_user ON user_sk = stored_sk
