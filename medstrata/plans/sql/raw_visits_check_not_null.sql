-- Visit rows lacking a visit id or a patient id.
SELECT visit_id, patient_id, visit_date, total_amount, created_at,
       CASE WHEN visit_id IS NULL AND patient_id IS NULL THEN 'both'
            WHEN visit_id IS NULL THEN 'visit_id' ELSE 'patient_id' END AS null_column
FROM raw_visits WHERE visit_id IS NULL OR patient_id IS NULL
