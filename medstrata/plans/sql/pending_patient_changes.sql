-- Pending patient rows as new, resent or changed.
SELECT batch_id, patient_id,
       CASE WHEN patient_id IS NULL THEN 'null_id'
            WHEN NOT EXISTS (SELECT 1 FROM raw_patients r WHERE r.patient_id = i.patient_id) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM raw_patients r WHERE r.patient_id = i.patient_id
                         AND r.first_name IS NOT DISTINCT FROM i.first_name
                         AND r.last_name IS NOT DISTINCT FROM i.last_name
                         AND r.gender IS NOT DISTINCT FROM i.gender
                         AND r.dob IS NOT DISTINCT FROM i.dob) THEN 'resend'
            ELSE 'change' END AS kind
FROM patient_inserts i
