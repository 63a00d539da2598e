-- Mart rows with a NULL patient id.
WITH mart AS (
SELECT * FROM @mart[raw_patients | raw_visits]
)
SELECT * FROM mart WHERE patient_id IS NULL
