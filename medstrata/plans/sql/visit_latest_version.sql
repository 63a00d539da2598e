-- Per non-NULL visit id the version loaded last; rows without an id as they are.
SELECT visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at FROM (
  SELECT *, row_number() OVER (
           PARTITION BY visit_id
           ORDER BY created_at DESC NULLS LAST, patient_id DESC NULLS LAST, visit_date DESC NULLS LAST,
                    diagnosis_code DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM raw_visits WHERE visit_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM raw_visits WHERE visit_id IS NULL
