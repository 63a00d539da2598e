-- Patient ids named by no visit row.
SELECT patient_id, COUNT(*) AS patient_rows FROM raw_patients p
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_visits v WHERE v.patient_id = p.patient_id)
GROUP BY patient_id
