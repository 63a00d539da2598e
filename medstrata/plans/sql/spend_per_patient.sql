-- Exact spend per patient id.
SELECT patient_id, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_spent
FROM raw_visits GROUP BY patient_id
