-- Visit rows present more than once with all columns equal.
SELECT visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at, COUNT(*) AS n_copies
FROM raw_visits GROUP BY ALL HAVING COUNT(*) > 1
