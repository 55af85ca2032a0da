-- Size and row range of each of the 40 export shards, empty ones included.
WITH s AS (
    SELECT row_no,
           CAST((row_number() OVER (ORDER BY row_no) - 1) // (count(*) OVER () // 40 + 1) AS INTEGER) AS shard
    FROM drivers
),
n AS (SELECT CAST(range AS INTEGER) AS shard FROM range(40))
SELECT n.shard, count(s.row_no) AS n_rows, min(s.row_no) AS first_row_no, max(s.row_no) AS last_row_no
FROM n LEFT JOIN s ON s.shard = n.shard
GROUP BY n.shard
