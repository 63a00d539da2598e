-- The mart at the start of each month: every row counts for all refreshes from its load on.
WITH refreshes AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2027-02-01', INTERVAL 1 MONTH)) AS refreshed_at
),
patients_then AS (
  SELECT p.* REPLACE ({'refreshed_at': refreshed_at, 'patient_id': patient_id} AS patient_id)
  FROM raw_patients AS p JOIN refreshes ON created_at <= refreshed_at
),
visits_then AS (
  SELECT v.* REPLACE ({'refreshed_at': refreshed_at, 'patient_id': patient_id} AS patient_id)
  FROM raw_visits AS v JOIN refreshes ON created_at <= refreshed_at
  WHERE patient_id IS NOT NULL
)
SELECT patient_id.refreshed_at AS refreshed_at, patient_id.patient_id AS patient_id, * EXCLUDE (patient_id)
FROM @mart[patients_then | visits_then]
