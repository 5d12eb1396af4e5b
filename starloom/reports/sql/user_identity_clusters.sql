WITH RECURSIVE accounts AS (
    SELECT DISTINCT user_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT user_id, email FROM dim_user UNION ALL SELECT user_id, email FROM user_exports)
    WHERE user_id IS NOT NULL
),
links AS (
    SELECT a.user_id AS reached, b.user_id AS neighbour
    FROM accounts a JOIN accounts b USING (address) WHERE contains(address, '@')
),
closure AS (
    SELECT user_id, user_id AS reached FROM accounts
    UNION
    SELECT user_id, neighbour FROM closure JOIN links USING (reached)
)
SELECT user_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM closure GROUP BY ALL
