-- Every raw patient row as stored.
SELECT patient_id, first_name, last_name, gender, dob, created_at FROM raw_patients
