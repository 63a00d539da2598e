-- Repeated raw visit ids with their distinct variants.
SELECT visit_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (patient_id, visit_date, diagnosis_code, total_amount)) AS n_variants
FROM raw_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING COUNT(*) > 1
