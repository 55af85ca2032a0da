-- Each roster row with the id and time of its current JSON capture (exact key).
WITH cur AS (
    SELECT nric, birth, capture_id, captured_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY nric, birth ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM api_captures
    )
    WHERE rn = 1
)
SELECT d.row_no, d.nric, d.birth, c.capture_id, c.captured_at
FROM drivers d LEFT JOIN cur c ON c.nric = d.nric AND c.birth = d.birth
