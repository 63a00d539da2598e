-- Display name per patient row.
SELECT patient_id, first_name, last_name,
       replace(upper(first_name), 'ẞ', 'SS') || ' ' || replace(upper(last_name), 'ẞ', 'SS') AS full_name
FROM raw_patients
