-- Each visit row with the first rule it breaks.
SELECT v.*,
  CASE WHEN visit_id IS NULL THEN 'null_visit_id'
       WHEN patient_id IS NULL THEN 'null_patient_id'
       WHEN NOT EXISTS (SELECT 1 FROM raw_patients p WHERE p.patient_id = v.patient_id) THEN 'unknown_patient_id'
       WHEN (CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END) IS NULL THEN 'bad_visit_date'
       WHEN total_amount IS NULL THEN 'null_amount'
       ELSE 'ok' END AS reason
FROM raw_visits v
