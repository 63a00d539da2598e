-- Unmatched visit patient ids equal to a patient id up to case and surrounding spaces.
WITH ids AS (SELECT DISTINCT patient_id FROM raw_patients WHERE patient_id IS NOT NULL),
     unmatched AS (
       SELECT patient_id AS visit_patient_id, COUNT(*) AS visit_rows FROM raw_visits
       WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM ids)
       GROUP BY patient_id)
SELECT u.visit_patient_id, i.patient_id, u.visit_rows
FROM unmatched u JOIN ids i
  ON replace(upper(trim(u.visit_patient_id)), 'ẞ', 'SS') = replace(upper(trim(i.patient_id)), 'ẞ', 'SS')
