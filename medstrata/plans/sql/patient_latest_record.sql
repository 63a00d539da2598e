-- Per non-NULL patient id the record loaded last; rows without an id as they are.
SELECT patient_id, first_name, last_name, gender, dob, created_at FROM (
  SELECT *, row_number() OVER (
           PARTITION BY patient_id
           ORDER BY created_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                    gender DESC NULLS LAST, dob DESC NULLS LAST) AS rn
  FROM raw_patients WHERE patient_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM raw_patients WHERE patient_id IS NULL
