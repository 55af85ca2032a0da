-- IDs on two or more roster rows, birth dates counted with null as one value.
SELECT nric, count(*) AS n_rows,
       count(DISTINCT birth) + max(CASE WHEN birth IS NULL THEN 1 ELSE 0 END) AS n_births,
       list_sort(list(row_no)) AS row_nos
FROM drivers
WHERE nric IS NOT NULL
GROUP BY nric
HAVING count(*) >= 2
