-- Activity per visit month, with rows loaded more than 30 days late.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END AS d FROM raw_visits)
SELECT date_trunc('month', d)::DATE AS month, COUNT(visit_id) AS visits,
       COUNT(DISTINCT patient_id) AS patients,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_amount,
       COUNT(*) FILTER (WHERE created_at > d::TIMESTAMP + INTERVAL 30 DAY) AS late_rows
FROM v WHERE d IS NOT NULL GROUP BY 1
