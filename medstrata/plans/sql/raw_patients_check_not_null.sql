-- Patient rows without an id.
SELECT * FROM raw_patients WHERE patient_id IS NULL
