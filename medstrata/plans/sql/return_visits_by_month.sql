-- Days on which a patient came, and those with another within 30 days.
WITH days AS (
  SELECT DISTINCT patient_id, @date[visit_date] AS day FROM raw_visits WHERE patient_id IS NOT NULL
)
SELECT CAST(date_trunc('month', a.day) AS DATE) AS month, COUNT(*) AS visit_days,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM days b WHERE b.patient_id = a.patient_id AND b.day > a.day AND b.day <= a.day + 30)) AS returned_days
FROM days a WHERE a.day IS NOT NULL GROUP BY 1
