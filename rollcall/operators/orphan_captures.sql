-- Captured keys that equal no roster row's key.
SELECT a.nric, a.birth, count(DISTINCT a.capture_id) AS n_captures, max(a.captured_at) AS last_captured_at
FROM api_captures a
WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.nric = a.nric AND d.birth = a.birth)
GROUP BY a.nric, a.birth
