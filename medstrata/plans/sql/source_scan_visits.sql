-- Every raw visit row as stored.
SELECT visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at FROM raw_visits
