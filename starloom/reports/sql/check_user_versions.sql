WITH measured AS (
    SELECT *,
        coalesce(valid_to < valid_from, false) AS inverted,
        (SELECT max(coalesce(e.valid_to, 'infinity')) FROM dim_user e
         WHERE e.user_id = v.user_id AND e.valid_from < v.valid_from
            AND coalesce(e.valid_to >= e.valid_from, true)) AS reach,
        (SELECT count(*) FROM dim_user c WHERE c.user_id = v.user_id AND c.is_current) AS open_versions,
        NOT EXISTS (FROM dim_user l WHERE l.user_id = v.user_id AND l.valid_from > v.valid_from) AS is_last
    FROM dim_user v
),
problems AS (
    SELECT user_sk, user_id, valid_from, unnest([
        CASE WHEN inverted THEN 'inverted' END,
        CASE WHEN NOT inverted AND valid_from <= reach THEN 'overlap' END,
        CASE WHEN NOT inverted AND valid_from - 1 > reach THEN 'gap' END,
        CASE WHEN is_current <> (valid_to IS NULL) THEN 'flag' END,
        CASE WHEN is_current AND open_versions > 1 THEN 'many_current' END,
        CASE WHEN is_last AND open_versions = 0 THEN 'no_current' END
    ]) AS problem
    FROM measured
)
SELECT user_sk, problem, user_id, valid_from FROM problems WHERE problem IS NOT NULL
