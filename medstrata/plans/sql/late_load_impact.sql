-- Every pair of a patient row and a visit row, now and as loaded when the visit's month ended.
WITH pairs AS (
  SELECT CAST(date_trunc('month', @date[visit_date]) AS DATE) AS month, v.visit_id, v.total_amount,
         v.created_at AS visit_loaded, p.created_at AS patient_loaded
  FROM raw_visits v JOIN raw_patients p ON v.patient_id = p.patient_id
),
timed AS (
  SELECT *, COALESCE(visit_loaded <= month + INTERVAL 1 MONTH, false) AS visit_known,
         COALESCE(patient_loaded <= month + INTERVAL 1 MONTH, false) AS patient_known
  FROM pairs WHERE month IS NOT NULL
)
SELECT month,
       COUNT(visit_id) FILTER (WHERE visit_known AND patient_known) AS visits_at_month_end,
       COUNT(visit_id) AS visits_now,
       COUNT(visit_id) FILTER (WHERE NOT visit_known) AS late_visits,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE visit_known AND patient_known), 0) AS DECIMAL(30,2)) AS spent_at_month_end,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(30,2)) AS spent_now,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE NOT visit_known), 0) AS DECIMAL(30,2)) AS late_spent
FROM timed GROUP BY month
