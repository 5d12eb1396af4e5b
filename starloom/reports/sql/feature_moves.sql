-- One row per move of a user from one feature to another within a session.
SELECT lag(feature_id) OVER timeline AS source, feature_id AS target
FROM ${user_facts} JOIN dim_feature USING (feature_sk)
WINDOW timeline AS (PARTITION BY user_id ORDER BY used_at, usage_id)
QUALIFY source <> target AND used_at <= lag(used_at) OVER timeline + INTERVAL 1800 SECONDS
