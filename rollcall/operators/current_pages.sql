-- Current HTML page per exact (nric, birth): greatest captured_at, then capture_id.
SELECT nric, birth, capture_id, captured_at, html
FROM (
    SELECT *, row_number() OVER (PARTITION BY nric, birth ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM page_captures
)
WHERE rn = 1
