-- Mart rows added, removed or changed by appending the accepted batches.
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
  SELECT c.visit_id, c.patient_id, c.visit_date, c.amount AS total_amount
  FROM checked c JOIN verdict USING (batch_id) WHERE verdict.bad_rows = 0
),
before AS (
  SELECT * FROM @mart[raw_patients | raw_visits]
),
after AS (
  SELECT * FROM @mart[(SELECT patient_id, first_name, last_name, gender, dob FROM raw_patients UNION ALL SELECT patient_id, first_name, last_name, gender, dob FROM patient_inserts) | (SELECT visit_id, patient_id, visit_date, total_amount FROM raw_visits UNION ALL SELECT visit_id, patient_id, visit_date, total_amount FROM accepted)]
)
SELECT COALESCE(a.patient_id, b.patient_id) AS patient_id,
       COALESCE(a.full_name, b.full_name) AS full_name,
       COALESCE(a.gender, b.gender) AS gender,
       COALESCE(a.birth_date, b.birth_date) AS birth_date,
       CASE WHEN b.total_visits IS NULL THEN 'added'
            WHEN a.total_visits IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.total_visits AS old_total_visits, a.total_visits AS new_total_visits,
       b.total_spent AS old_total_spent, a.total_spent AS new_total_spent,
       b.latest_visit_date AS old_latest_visit_date, a.latest_visit_date AS new_latest_visit_date
FROM before b FULL OUTER JOIN after a
  ON b.patient_id IS NOT DISTINCT FROM a.patient_id
 AND b.full_name IS NOT DISTINCT FROM a.full_name
 AND b.gender IS NOT DISTINCT FROM a.gender
 AND b.birth_date IS NOT DISTINCT FROM a.birth_date
WHERE b.total_visits IS NULL OR a.total_visits IS NULL
   OR b.total_visits <> a.total_visits OR b.total_spent <> a.total_spent
   OR b.latest_visit_date IS DISTINCT FROM a.latest_visit_date
