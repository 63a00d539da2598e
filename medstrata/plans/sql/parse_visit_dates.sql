-- Distinct visit date texts with their strict parse.
SELECT visit_date AS date_text, CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END AS parsed, COUNT(*) AS n_rows
FROM raw_visits WHERE visit_date IS NOT NULL GROUP BY visit_date
