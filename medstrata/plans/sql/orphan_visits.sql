-- Visit rows that match no patient row.
SELECT visit_id, patient_id, visit_date, total_amount,
       CASE WHEN patient_id IS NULL THEN 'null_patient_id' ELSE 'unknown_patient_id' END AS reason
FROM raw_visits v
WHERE NOT EXISTS (SELECT 1 FROM raw_patients p WHERE p.patient_id = v.patient_id)
