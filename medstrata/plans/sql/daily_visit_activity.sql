-- Activity per strictly parsed visit date.
SELECT CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END AS visit_date, COUNT(*) AS visit_rows, COUNT(visit_id) AS visits,
       COUNT(DISTINCT patient_id) AS patients,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM raw_visits GROUP BY 1
