-- Rows loaded per load day and how many were late.
WITH v AS (SELECT created_at, created_at::DATE AS load_date, CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END AS d FROM raw_visits)
SELECT load_date, COUNT(*) AS loaded_rows,
       COUNT(*) FILTER (WHERE d IS NOT NULL AND created_at > d::TIMESTAMP + INTERVAL 30 DAY) AS late_rows,
       CAST(MAX(date_diff('day', d, load_date)) AS INTEGER) AS max_lag_days
FROM v GROUP BY load_date
