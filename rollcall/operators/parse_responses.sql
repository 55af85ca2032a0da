-- One row per distinct JSON capture: readability, no-record and no-licence flags and the licence list (DuckDB dialect).
WITH caps AS (
    SELECT capture_id, any_value(body) AS body FROM api_captures GROUP BY capture_id
),
valid AS (
    SELECT capture_id, CASE WHEN json_valid(body) THEN body END AS body FROM caps
),
doc AS (
    SELECT capture_id,
           CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body,
           coalesce(json_type(body) = 'OBJECT', FALSE) AS is_obj
    FROM valid
),
flags AS (
    SELECT capture_id, body,
        CASE
            WHEN NOT is_obj THEN TRUE
            WHEN json_type(body, '$.status') IS NOT NULL AND json_type(body, '$.status') <> 'OBJECT' THEN TRUE
            WHEN json_type(body, '$.vlInfos') IS NULL OR json_type(body, '$.vlInfos') IN ('NULL', 'ARRAY') THEN FALSE
            WHEN json_type(body, '$.vlInfos') = 'OBJECT' AND len(json_keys(body, '$.vlInfos')) = 0 THEN FALSE
            ELSE TRUE
        END AS unreadable
    FROM doc
),
elems AS (
    SELECT capture_id, unnest(json_extract(body, '$.vlInfos[*]')) AS e,
           unnest(range(CAST(json_array_length(body, '$.vlInfos') AS BIGINT))) AS i
    FROM flags
    WHERE NOT unreadable AND json_type(body, '$.vlInfos') = 'ARRAY' AND json_array_length(body, '$.vlInfos') > 0
),
lists AS (
    SELECT capture_id,
        list(CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack(
            type := CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END,
            status := CASE WHEN json_type(e, '$.status') = 'VARCHAR' THEN json_extract_string(e, '$.status') END,
            expiryDate := CASE WHEN json_type(e, '$.expiryDate') = 'VARCHAR' THEN json_extract_string(e, '$.expiryDate') END
        ) END ORDER BY i) AS licences
    FROM elems
    GROUP BY capture_id
)
SELECT f.capture_id, f.unreadable,
    coalesce((NOT f.unreadable) AND (
        (json_type(f.body, '$.status.statusCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
            AND CAST(json_extract(f.body, '$.status.statusCode') AS DOUBLE) = 0)
        OR (json_type(f.body, '$.status.statusCode') = 'BOOLEAN' AND json_extract_string(f.body, '$.status.statusCode') = 'false')
    ), FALSE) AS no_record,
    coalesce((NOT f.unreadable) AND (
        json_type(f.body, '$.vlInfos') IS NULL OR json_type(f.body, '$.vlInfos') = 'NULL'
        OR (json_type(f.body, '$.vlInfos') = 'ARRAY' AND json_array_length(f.body, '$.vlInfos') = 0)
        OR (json_type(f.body, '$.vlInfos') = 'OBJECT' AND len(json_keys(f.body, '$.vlInfos')) = 0)
    ), FALSE) AS no_licences,
    l.licences
FROM flags f LEFT JOIN lists l ON l.capture_id = f.capture_id
