-- Each patient row with the first rule it breaks.
SELECT p.*,
  CASE WHEN patient_id IS NULL THEN 'null_patient_id'
       WHEN (SELECT COUNT(*) FROM raw_patients q WHERE q.patient_id = p.patient_id) > 1 THEN 'duplicate_patient_id'
       WHEN first_name IS NULL OR last_name IS NULL THEN 'missing_name'
       WHEN (CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(dob) AS DATE) END) IS NULL THEN 'bad_birth_date'
       ELSE 'ok' END AS reason
FROM raw_patients p
