-- Staged visits: strictly typed visit date, the rest as loaded.
SELECT visit_id, patient_id,
       CASE WHEN regexp_full_match(trim(visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(visit_date) AS DATE) END AS visit_date,
       diagnosis_code, total_amount, created_at
FROM raw_visits
