-- Patient ids holding at least one percent of visit rows.
SELECT patient_id, COUNT(*) AS visit_rows,
       COUNT(*) / (SELECT COUNT(*) FROM raw_visits)::DOUBLE AS share
FROM raw_visits WHERE patient_id IS NOT NULL GROUP BY patient_id
HAVING COUNT(*) / (SELECT COUNT(*) FROM raw_visits)::DOUBLE >= 0.01
