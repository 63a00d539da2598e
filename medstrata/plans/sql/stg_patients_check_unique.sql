-- Staged patient ids held by more than one row.
SELECT patient_id, COUNT(*) AS n_rows FROM raw_patients
WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING COUNT(*) > 1
