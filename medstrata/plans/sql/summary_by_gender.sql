-- The mart rolled up by recorded gender.
WITH mart AS (
SELECT * FROM @mart[raw_patients | raw_visits]
)
SELECT gender, COUNT(*) AS summary_rows,
       CAST(SUM(total_visits) AS BIGINT) AS total_visits,
       CAST(COALESCE(SUM(total_spent), 0) AS DECIMAL(30,2)) AS total_spent,
       COUNT(*) FILTER (WHERE total_visits > 0) AS patients_with_visits
FROM mart GROUP BY gender
