-- NULL, blank and distinct counts per raw column.
SELECT 'raw_patients' AS table_name, 'patient_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(patient_id) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(patient_id) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT patient_id) AS n_distinct FROM raw_patients
UNION ALL
SELECT 'raw_patients' AS table_name, 'first_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(first_name) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(first_name) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT first_name) AS n_distinct FROM raw_patients
UNION ALL
SELECT 'raw_patients' AS table_name, 'last_name' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(last_name) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(last_name) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT last_name) AS n_distinct FROM raw_patients
UNION ALL
SELECT 'raw_patients' AS table_name, 'gender' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(gender) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(gender) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT gender) AS n_distinct FROM raw_patients
UNION ALL
SELECT 'raw_patients' AS table_name, 'dob' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(dob) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(dob) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT dob) AS n_distinct FROM raw_patients
UNION ALL
SELECT 'raw_patients' AS table_name, 'created_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(created_at) AS n_null, CAST(0 AS BIGINT) AS n_blank, COUNT(DISTINCT created_at) AS n_distinct FROM raw_patients
UNION ALL
SELECT 'raw_visits' AS table_name, 'visit_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(visit_id) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(visit_id) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT visit_id) AS n_distinct FROM raw_visits
UNION ALL
SELECT 'raw_visits' AS table_name, 'patient_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(patient_id) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(patient_id) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT patient_id) AS n_distinct FROM raw_visits
UNION ALL
SELECT 'raw_visits' AS table_name, 'visit_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(visit_date) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(visit_date) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT visit_date) AS n_distinct FROM raw_visits
UNION ALL
SELECT 'raw_visits' AS table_name, 'diagnosis_code' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(diagnosis_code) AS n_null, CAST(COUNT(*) FILTER (WHERE trim(diagnosis_code) = '') AS BIGINT) AS n_blank, COUNT(DISTINCT diagnosis_code) AS n_distinct FROM raw_visits
UNION ALL
SELECT 'raw_visits' AS table_name, 'total_amount' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(total_amount) AS n_null, CAST(0 AS BIGINT) AS n_blank, COUNT(DISTINCT total_amount) AS n_distinct FROM raw_visits
UNION ALL
SELECT 'raw_visits' AS table_name, 'created_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(created_at) AS n_null, CAST(0 AS BIGINT) AS n_blank, COUNT(DISTINCT created_at) AS n_distinct FROM raw_visits
