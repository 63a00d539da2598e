-- Distinct birth date texts with their strict parse.
SELECT dob AS dob_text, CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(dob) AS DATE) END AS parsed, COUNT(*) AS n_rows
FROM raw_patients WHERE dob IS NOT NULL GROUP BY dob
