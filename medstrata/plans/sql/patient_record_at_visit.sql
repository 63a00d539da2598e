-- For each visit, the latest load up to its own that names the patient, and all records of that load.
WITH typed AS (
  SELECT *,
         CASE WHEN shaped AND length(int_digits) <= 8
              THEN round(CAST((CASE WHEN int_digits = '' THEN '0' ELSE int_digits END) || '.' || frac3 AS DECIMAL(11,3)), 2)
         END AS magnitude
  FROM (SELECT *,
               regexp_full_match(trim(total_amount), '[+-]?[0-9]+(\.[0-9]+)?') AS shaped,
               ltrim(regexp_extract(trim(total_amount), '^[+-]?([0-9]*)', 1), '0') AS int_digits,
               rpad(substr(regexp_extract(trim(total_amount), '\.([0-9]+)$', 1), 1, 3), 3, '0') AS frac3,
               starts_with(trim(total_amount), '-') AS negative
        FROM visit_inserts)
),
checked AS (
  SELECT *,
         total_amount IS NULL OR (magnitude IS NOT NULL AND magnitude < 100000000) AS valid,
         CASE WHEN magnitude IS NOT NULL AND magnitude < 100000000
              THEN CAST(CASE WHEN negative THEN -magnitude ELSE magnitude END AS DECIMAL(10,2)) END AS amount
  FROM typed
),
verdict AS (
  SELECT batch_id, COUNT(*) AS batch_rows, COUNT(*) FILTER (WHERE NOT valid) AS bad_rows
  FROM checked GROUP BY batch_id
),
accepted AS (
  SELECT batch_id, c.visit_id, c.patient_id, c.visit_date, c.diagnosis_code, c.amount AS total_amount
  FROM checked c JOIN verdict USING (batch_id) WHERE verdict.bad_rows = 0
),
visit AS (
  SELECT -1 AS load, visit_id, patient_id, visit_date, diagnosis_code, total_amount FROM raw_visits
  UNION ALL SELECT batch_id, visit_id, patient_id, visit_date, diagnosis_code, total_amount FROM accepted
),
record AS (
  SELECT DISTINCT load, patient_id, replace(upper(first_name), 'ẞ', 'SS') AS first_name, replace(upper(last_name), 'ẞ', 'SS') AS last_name, gender, @date[dob] AS birth_date
  FROM (SELECT -1 AS load, patient_id, first_name, last_name, gender, dob FROM raw_patients
        UNION ALL SELECT batch_id, patient_id, first_name, last_name, gender, dob FROM patient_inserts)
),
latest AS (
  SELECT v.load, v.patient_id, max(r.load) AS named
  FROM (SELECT DISTINCT load, patient_id FROM visit) v JOIN (SELECT DISTINCT load, patient_id FROM record) r
    ON r.patient_id = v.patient_id AND r.load <= v.load
  GROUP BY ALL
)
SELECT nullif(visit.load, -1) AS batch_id, visit_id, visit.patient_id, @date[visit_date] AS visit_date, diagnosis_code, total_amount,
       first_name, last_name, gender, birth_date
FROM visit
LEFT JOIN latest ON latest.load = visit.load AND latest.patient_id = visit.patient_id
LEFT JOIN record ON record.patient_id = latest.patient_id AND record.load = latest.named
