-- Date texts that do not parse strictly.
SELECT 'raw_patients' AS table_name, 'dob' AS column_name, dob AS text, COUNT(*) AS n_rows
FROM raw_patients WHERE dob IS NOT NULL AND (CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(dob) AS DATE) END) IS NULL GROUP BY dob
UNION ALL
SELECT 'raw_visits', 'visit_date', visit_date, COUNT(*)
FROM raw_visits WHERE visit_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END) IS NULL GROUP BY visit_date
