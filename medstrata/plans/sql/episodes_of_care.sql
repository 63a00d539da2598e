-- An episode begins with each date that no other date of the patient precedes by at most 30 days.
WITH visit AS (SELECT patient_id, @date[visit_date] AS day, total_amount FROM raw_visits WHERE patient_id IS NOT NULL),
day AS (SELECT DISTINCT patient_id, day FROM visit WHERE day IS NOT NULL),
beginning AS (
  SELECT patient_id, day AS first_date FROM day
  WHERE NOT EXISTS (SELECT 1 FROM day AS earlier WHERE earlier.patient_id = day.patient_id AND earlier.day < day.day AND day.day - earlier.day <= 30)
)
SELECT visit.patient_id, first_date, max(day) AS last_date, count(DISTINCT day) AS visit_days, count(*) AS visit_rows,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS total_amount
FROM visit ASOF JOIN beginning ON visit.patient_id = beginning.patient_id AND visit.day >= beginning.first_date
GROUP BY 1, 2
