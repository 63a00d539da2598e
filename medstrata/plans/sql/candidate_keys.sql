-- Every set of columns at once; a grouping bit is 1 for a column outside the set.
WITH patient_sets AS (
  SELECT 'raw_patients' AS table_name, grouping_id(patient_id, first_name, last_name, gender, dob, created_at) AS outside, count(*) AS n
  FROM (SELECT DISTINCT * FROM raw_patients) GROUP BY CUBE (patient_id, first_name, last_name, gender, dob, created_at)
),
visit_sets AS (
  SELECT 'raw_visits' AS table_name, grouping_id(visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at) AS outside, count(*) AS n
  FROM (SELECT DISTINCT * FROM raw_visits) GROUP BY CUBE (visit_id, patient_id, visit_date, diagnosis_code, total_amount, created_at)
),
sets AS (
  SELECT table_name, outside, CAST(coalesce(sum(n) FILTER (n > 1), 0) AS BIGINT) AS shared_rows, sum(n) AS n_rows
  FROM (FROM patient_sets UNION ALL FROM visit_sets) WHERE outside < 63 GROUP BY ALL
),
keys AS (SELECT * FROM sets WHERE shared_rows <= 0.05 * n_rows),
columns AS (
  SELECT 'raw_patients' AS table_name, ['patient_id', 'first_name', 'last_name', 'gender', 'dob', 'created_at'] AS names
  UNION ALL SELECT 'raw_visits', ['visit_id', 'patient_id', 'visit_date', 'diagnosis_code', 'total_amount', 'created_at']
)
SELECT table_name, array_to_string([names[i] FOR i IN range(1, 7) IF (outside >> (6 - i)) & 1 = 0], ',') AS key_columns, shared_rows
FROM keys k JOIN columns USING (table_name)
WHERE NOT EXISTS (FROM keys s WHERE s.table_name = k.table_name AND s.outside <> k.outside AND s.outside | k.outside = s.outside)
