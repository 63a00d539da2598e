-- Visits and spend per diagnosis code as recorded.
SELECT diagnosis_code, COUNT(*) AS visit_rows, COUNT(visit_id) AS visits,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_amount,
       MAX(CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END) AS latest_visit_date
FROM raw_visits GROUP BY diagnosis_code
