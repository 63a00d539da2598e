-- Patient rows paired with their visit rows; patients without visits kept.
SELECT p.patient_id, p.first_name, p.last_name, v.visit_id,
       CASE WHEN regexp_full_match(trim(v.visit_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(trim(v.visit_date) AS DATE) END AS visit_date,
       v.total_amount
FROM raw_patients p LEFT JOIN raw_visits v ON p.patient_id = v.patient_id
