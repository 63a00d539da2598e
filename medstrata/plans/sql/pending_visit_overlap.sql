-- Pending visit rows whose id is loaded: resends and corrections.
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
)
SELECT c.batch_id, c.visit_id,
       CASE WHEN EXISTS (SELECT 1 FROM raw_visits r WHERE r.visit_id = c.visit_id
                         AND r.patient_id IS NOT DISTINCT FROM c.patient_id
                         AND r.visit_date IS NOT DISTINCT FROM c.visit_date
                         AND r.diagnosis_code IS NOT DISTINCT FROM c.diagnosis_code
                         AND r.total_amount IS NOT DISTINCT FROM c.amount)
            THEN 'resend' ELSE 'correction' END AS kind,
       (SELECT COUNT(*) FROM raw_visits r WHERE r.visit_id = c.visit_id) AS raw_rows
FROM checked c
WHERE c.visit_id IS NOT NULL AND EXISTS (SELECT 1 FROM raw_visits r WHERE r.visit_id = c.visit_id)
