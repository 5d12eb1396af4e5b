-- Everything but the scores, which take an iteration.
WITH moves AS ${feature_moves}
SELECT feature_id,
    (SELECT count(*) FROM moves WHERE target = feature_id) AS moves_in,
    (SELECT count(*) FROM moves WHERE source = feature_id) AS moves_out
FROM dim_feature
