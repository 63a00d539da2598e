-- Patient ids held by more than one mart row.
WITH mart AS (
SELECT * FROM @mart[raw_patients | raw_visits]
)
SELECT patient_id, COUNT(*) AS n_rows
FROM mart WHERE patient_id IS NOT NULL
GROUP BY patient_id HAVING COUNT(*) > 1
