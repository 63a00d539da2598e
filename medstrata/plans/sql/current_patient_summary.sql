-- The mart over the latest patient records and latest visit versions.
WITH latest_patients AS (
SELECT patient_id, first_name, last_name, gender, dob, created_at FROM (
  SELECT *, row_number() OVER (
           PARTITION BY patient_id
           ORDER BY created_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                    gender DESC NULLS LAST, dob DESC NULLS LAST) AS rn
  FROM raw_patients WHERE patient_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM raw_patients WHERE patient_id IS NULL
),
latest_visits AS (
SELECT visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at FROM (
  SELECT *, row_number() OVER (
           PARTITION BY visit_id
           ORDER BY created_at DESC NULLS LAST, patient_id DESC NULLS LAST, visit_date DESC NULLS LAST,
                    diagnosis_code DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM raw_visits WHERE visit_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM raw_visits WHERE visit_id IS NULL
)
SELECT * FROM @mart[latest_patients | latest_visits]
