WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY feature_id) AS users
    FROM (SELECT DISTINCT user_id, feature_id FROM ${user_facts} JOIN dim_feature USING (feature_sk))
)
SELECT a.feature_id AS feature_a, b.feature_id AS feature_b, a.users AS users_a, b.users AS users_b,
    count(*) AS users_both, count(*) * (SELECT count(DISTINCT user_id) FROM uses) / (a.users * b.users) AS lift
FROM uses a JOIN uses b ON a.user_id = b.user_id AND a.feature_id < b.feature_id
GROUP BY 1, 2, 3, 4
