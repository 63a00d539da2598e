-- People registered under several patient ids.
WITH people AS (
  SELECT DISTINCT replace(upper(trim(first_name)), 'ẞ', 'SS') AS first_name, replace(upper(trim(last_name)), 'ẞ', 'SS') AS last_name,
         @date[dob] AS birth_date, patient_id
  FROM raw_patients
  WHERE patient_id IS NOT NULL AND trim(first_name) <> '' AND trim(last_name) <> ''
)
SELECT first_name, last_name, birth_date, patient_id,
       (SELECT COUNT(*) FROM raw_visits v WHERE v.patient_id = p.patient_id) AS visit_rows,
       CAST(COALESCE((SELECT SUM(total_amount) FROM raw_visits v WHERE v.patient_id = p.patient_id), 0) AS DECIMAL(20,2)) AS total_amount
FROM people p WHERE birth_date IS NOT NULL
QUALIFY COUNT(*) OVER (PARTITION BY first_name, last_name, birth_date) > 1
