-- Latest valid visit date per patient id.
SELECT patient_id, MAX(CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END) AS latest_visit_date FROM raw_visits GROUP BY patient_id
