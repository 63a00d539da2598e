-- Staged patients: upper-cased names, strictly typed birth date.
SELECT patient_id,
       replace(upper(first_name), 'ẞ', 'SS') AS first_name,
       replace(upper(last_name), 'ẞ', 'SS') AS last_name,
       gender,
       CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(dob) AS DATE) END AS birth_date,
       created_at
FROM raw_patients
