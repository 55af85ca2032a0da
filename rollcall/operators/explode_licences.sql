-- One row per licence element of each readable current JSON capture (DuckDB dialect).
WITH cur AS (
    SELECT nric, birth, capture_id, body
    FROM (
        SELECT *, row_number() OVER (PARTITION BY nric, birth ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM api_captures
    )
    WHERE rn = 1
),
valid AS (
    SELECT nric, birth, capture_id, CASE WHEN json_valid(body) THEN body END AS body FROM cur
),
doc AS (
    SELECT nric, birth, capture_id, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body FROM valid
),
readable AS (
    SELECT * FROM doc
    WHERE body IS NOT NULL
      AND (json_type(body, '$.status') IS NULL OR json_type(body, '$.status') = 'OBJECT')
      AND json_type(body, '$.vlInfos') = 'ARRAY'
      AND json_array_length(body, '$.vlInfos') > 0
),
elems AS (
    SELECT nric, birth, capture_id, unnest(json_extract(body, '$.vlInfos[*]')) AS e,
           unnest(range(CAST(json_array_length(body, '$.vlInfos') AS BIGINT))) AS i
    FROM readable
)
SELECT nric, birth, capture_id, CAST(i + 1 AS INTEGER) AS pos,
    CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END AS type,
    CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.status') = 'VARCHAR' THEN json_extract_string(e, '$.status') END AS status,
    CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.expiryDate') = 'VARCHAR' THEN json_extract_string(e, '$.expiryDate') END AS expiryDate
FROM elems
