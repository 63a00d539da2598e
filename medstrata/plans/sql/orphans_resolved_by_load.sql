-- Orphan visit patient ids that pending patient batches would resolve.
WITH orphan AS (
  SELECT patient_id, COUNT(*) AS visit_rows FROM raw_visits v
  WHERE patient_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM raw_patients p WHERE p.patient_id = v.patient_id)
  GROUP BY patient_id),
pending AS (
  SELECT patient_id, COUNT(*) AS pending_rows, MIN(batch_id) AS first_batch_id
  FROM patient_inserts WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT o.patient_id, o.visit_rows, p.pending_rows, p.first_batch_id
FROM orphan o JOIN pending p USING (patient_id)
