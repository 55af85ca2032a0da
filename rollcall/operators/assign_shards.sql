-- Export shard of each roster row: rank by row_no from 0, divided by count // 40 + 1.
SELECT row_no,
       CAST((row_number() OVER (ORDER BY row_no) - 1) // (count(*) OVER () // 40 + 1) AS INTEGER) AS shard
FROM drivers
