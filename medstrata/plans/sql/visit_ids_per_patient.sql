-- Visit rows and visit ids per patient id.
SELECT patient_id, COUNT(*) AS visit_rows, COUNT(visit_id) AS visits FROM raw_visits GROUP BY patient_id
