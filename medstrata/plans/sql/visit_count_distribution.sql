-- Mart rows per visit count.
WITH mart AS (
SELECT * FROM @mart[raw_patients | raw_visits]
)
SELECT total_visits, COUNT(*) AS summary_rows,
       CAST(COALESCE(SUM(total_spent), 0) AS DECIMAL(30,2)) AS total_spent
FROM mart GROUP BY total_visits
