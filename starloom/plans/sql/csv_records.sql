-- The records after each routed file's header. The text is cut into quoted sections, separators and what lies
-- between; counting the separators before a token gives its record and field.
WITH cut AS (
    SELECT object_key,
        regexp_extract_all(content, '"(?:[^"]|"")*"?|\r\n|[,\r\n]|[^",\r\n]+')
            || CASE WHEN ends_with(content, e'\n') THEN [] ELSE [e'\n'] END AS tokens
    FROM ${routed_files}
),
tokens AS (SELECT object_key, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM cut),
placed AS (
    SELECT *,
        count(*) FILTER (token IN (e'\n', e'\r\n')) OVER earlier AS record_no,
        count(*) FILTER (token = ',') OVER earlier AS field_no,
        token[1] = '"' AND (len(token) - len(replace(token, '"', ''))) % 2 = 1 AS unclosed,
        CASE WHEN token[1] = '"' THEN replace(token[2:-2], '""', '"')
             WHEN token NOT IN (',', e'\n', e'\r\n') THEN token END AS piece
    FROM tokens
    WINDOW earlier AS (PARTITION BY object_key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
fields AS (
    SELECT object_key, record_no, string_agg(piece, '' ORDER BY n) AS text, bool_or(unclosed) AS unclosed,
        row_number() OVER (PARTITION BY object_key, record_no ORDER BY field_no) AS position
    FROM placed WHERE record_no > 0 GROUP BY object_key, record_no, field_no
),
typed AS (
    SELECT fields.*, len(kinds) AS width,
        CASE
            WHEN kinds[position] = 'text' THEN text
            WHEN kinds[position] = 'id' AND regexp_full_match(translate(text, '{}-', ''), '[0-9a-fA-F]{32}')
                THEN translate(text, '{}-', '')::UUID::VARCHAR
            WHEN kinds[position] = 'time'
                AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(text AS TIMESTAMP)::VARCHAR
            WHEN kinds[position] = 'int' AND regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS INT)::VARCHAR
        END AS parsed
    FROM fields JOIN ${routed_files} USING (object_key)
)
SELECT object_key, record_no, list(parsed ORDER BY position) AS fields,
    bool_or(unclosed OR (text IS NOT NULL AND parsed IS NULL)) OR count(*) <> min(width) AS is_bad
FROM typed GROUP BY object_key, record_no
