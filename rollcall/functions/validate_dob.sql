-- Real Gregorian birth dates written day-month-year (day 01-31, 1-9 or ' 1'-' 9'; month 01-12 or 1-9).
SELECT row_no, birth,
    coalesce(
        regexp_full_match(birth, '(0[1-9]|[12][0-9]|3[01]|[1-9]| [1-9])-(0[1-9]|1[0-2]|[1-9])-([0-9]{4})')
        AND regexp_extract(birth, '-([0-9]{4})$', 1) <> '0000'
        AND TRY_CAST(
            regexp_extract(birth, '-([0-9]{4})$', 1) || '-' ||
            lpad(regexp_extract(birth, '-([0-9]+)-', 1), 2, '0') || '-' ||
            lpad(trim(regexp_extract(birth, '^([ 0-9]+)-', 1)), 2, '0') AS DATE) IS NOT NULL,
        FALSE) AS dob_ok
FROM drivers
