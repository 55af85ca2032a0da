-- Identity number shape: S/T/F/G, seven Unicode decimal digits, a capital letter, optional final newline.
SELECT row_no, nric, coalesce(regexp_full_match(nric, '[STFG]\p{Nd}{7}[A-Z]\n?'), FALSE) AS id_ok
FROM drivers
