-- The JSON licence check stated with joins and GROUP BY (DuckDB dialect):
-- one row per roster row with expiry and remarks. Reads views drivers and
-- api_captures.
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
    SELECT nric, birth, capture_id,
           CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body,
           coalesce(json_type(body) = 'OBJECT', FALSE) AS is_obj
    FROM valid
),
parsed AS (
    SELECT nric, birth, capture_id, body,
        CASE
            WHEN NOT is_obj THEN TRUE
            WHEN json_type(body, '$.status') IS NOT NULL AND json_type(body, '$.status') <> 'OBJECT' THEN TRUE
            WHEN json_type(body, '$.vlInfos') IS NULL OR json_type(body, '$.vlInfos') IN ('NULL', 'ARRAY') THEN FALSE
            WHEN json_type(body, '$.vlInfos') = 'OBJECT' AND len(json_keys(body, '$.vlInfos')) = 0 THEN FALSE
            ELSE TRUE
        END AS unreadable,
        is_obj AND (
            (json_type(body, '$.status.statusCode') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                AND CAST(json_extract(body, '$.status.statusCode') AS DOUBLE) = 0)
            OR (json_type(body, '$.status.statusCode') = 'BOOLEAN' AND json_extract_string(body, '$.status.statusCode') = 'false')
        ) AS no_record,
        is_obj AND (
            json_type(body, '$.vlInfos') IS NULL OR json_type(body, '$.vlInfos') = 'NULL'
            OR (json_type(body, '$.vlInfos') = 'ARRAY' AND json_array_length(body, '$.vlInfos') = 0)
            OR (json_type(body, '$.vlInfos') = 'OBJECT' AND len(json_keys(body, '$.vlInfos')) = 0)
        ) AS no_licences
    FROM doc
),
elems AS (
    SELECT nric, birth, unnest(json_extract(body, '$.vlInfos[*]')) AS e
    FROM parsed
    WHERE NOT unreadable AND json_type(body, '$.vlInfos') = 'ARRAY'
),
lic AS (
    SELECT nric, birth,
        json_type(e) = 'OBJECT' AS is_obj,
        CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END AS ltype,
        CASE WHEN json_type(e, '$.status') = 'VARCHAR' THEN json_extract_string(e, '$.status') END AS lstatus,
        CASE WHEN json_type(e, '$.expiryDate') = 'VARCHAR' THEN json_extract_string(e, '$.expiryDate') END AS lexpiry
    FROM elems
),
rule(dtype, bus, ltype) AS (
    VALUES
        ('PRIVATE_HIRE', TRUE, 'Bus Driver''s Vocational Licence (BDVL)'),
        ('HOURLY_RENTAL', TRUE, 'Bus Driver''s Vocational Licence (BDVL)'),
        ('PRIVATE_HIRE', FALSE, 'Taxi Driver''s Vocational Licence (TDVL)'),
        ('PRIVATE_HIRE', FALSE, 'Private Hire Car Driver''s Vocational Licence (PDVL)'),
        ('HOURLY_RENTAL', FALSE, 'Taxi Driver''s Vocational Licence (TDVL)'),
        ('HOURLY_RENTAL', FALSE, 'Private Hire Car Driver''s Vocational Licence (PDVL)'),
        ('TAXI', TRUE, 'Taxi Driver''s Vocational Licence (TDVL)'),
        ('TAXI', FALSE, 'Taxi Driver''s Vocational Licence (TDVL)')
),
priority(status, rank) AS (
    VALUES ('Revoked', 1), ('Suspended', 2), ('Cancelled', 3), ('Application Lapsed', 4),
           ('Approved to Attend Course', 5), ('Pending Licence Issuance', 6),
           ('Application Withdrawn', 7), ('Expired', 8)
),
roster AS (
    SELECT d.*,
        coalesce(regexp_full_match(d.nric, '[STFG]\p{Nd}{7}[A-Z]\n?'), FALSE) AS id_ok,
        coalesce(
            regexp_full_match(d.birth, '(0[1-9]|[12][0-9]|3[01]|[1-9]| [1-9])-(0[1-9]|1[0-2]|[1-9])-([0-9]{4})')
            AND regexp_extract(d.birth, '-([0-9]{4})$', 1) <> '0000'
            AND TRY_CAST(
                regexp_extract(d.birth, '-([0-9]{4})$', 1) || '-' ||
                lpad(regexp_extract(d.birth, '-([0-9]+)-', 1), 2, '0') || '-' ||
                lpad(trim(regexp_extract(d.birth, '^([ 0-9]+)-', 1)), 2, '0') AS DATE) IS NOT NULL,
            FALSE) AS dob_ok,
        d.type IN ('PRIVATE_HIRE', 'HOURLY_RENTAL', 'TAXI') AS type_ok,
        coalesce(d.car_type = 3001, FALSE) AS bus
    FROM drivers d
),
per_row AS (
    SELECT r.row_no,
        count(*) FILTER (WHERE NOT l.is_obj) AS n_nonobj,
        count(*) FILTER (WHERE ru.ltype IS NOT NULL) AS n_elig,
        bool_or(ru.ltype IS NOT NULL AND l.lstatus = 'Valid') AS has_valid,
        max(l.lexpiry) FILTER (WHERE ru.ltype IS NOT NULL AND l.lstatus = 'Valid'
                               AND l.lexpiry IS NOT NULL AND l.lexpiry <> '' AND l.lexpiry <> 'N.A.') AS max_expiry,
        min(p.rank) FILTER (WHERE ru.ltype IS NOT NULL) AS best_rank
    FROM roster r
    JOIN lic l ON l.nric = r.nric AND l.birth = r.birth
    LEFT JOIN rule ru ON ru.dtype = r.type AND ru.bus = r.bus AND ru.ltype = l.ltype AND l.is_obj
    LEFT JOIN priority p ON p.status = l.lstatus
    GROUP BY r.row_no
),
verdict AS (
    SELECT r.*, pr.capture_id, pr.unreadable, pr.no_record, pr.no_licences, x.n_nonobj, x.n_elig, x.has_valid, x.max_expiry, x.best_rank,
        CASE
            WHEN NOT (r.id_ok AND r.dob_ok) THEN 'Invalid NRIC or DOB'
            WHEN pr.capture_id IS NULL OR pr.unreadable THEN 'Error'
            WHEN pr.no_record THEN 'No record found'
            WHEN pr.no_licences THEN 'No VL record found'
            WHEN NOT r.type_ok OR r.type IS NULL THEN 'Invalid driver type'
            WHEN x.n_nonobj > 0 THEN 'Error'
            WHEN coalesce(x.n_elig, 0) = 0 THEN 'No valid record of corresponding license'
            WHEN x.has_valid THEN NULL
            WHEN x.best_rank IS NOT NULL THEN (SELECT status FROM priority WHERE rank = x.best_rank)
            ELSE 'Unknown status found'
        END AS pre_remarks
    FROM roster r
    LEFT JOIN parsed pr ON pr.nric = r.nric AND pr.birth = r.birth
    LEFT JOIN per_row x ON x.row_no = r.row_no
)
SELECT row_no, name, nric, birth, type, car_type, vl_expiry_date, company, vehicle_no,
    CASE WHEN pre_remarks IS NULL THEN max_expiry END AS expiry,
    CASE
        WHEN pre_remarks IS NULL AND (vl_expiry_date IS NULL OR max_expiry IS NULL OR vl_expiry_date <> max_expiry)
            THEN 'Mismatched expiry'
        ELSE pre_remarks
    END AS remarks
FROM verdict
