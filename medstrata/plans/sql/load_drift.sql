-- Both cumulative distributions at every value that the batch or the raw table holds.
WITH typed AS (
  SELECT batch_id, diagnosis_code, TRY_CAST(trim(total_amount) AS DECIMAL(10,2)) AS total_amount FROM visit_inserts
  WHERE batch_id NOT IN (
    SELECT batch_id FROM visit_inserts WHERE total_amount IS NOT NULL
    AND (NOT regexp_full_match(trim(total_amount), '[+-]?[0-9]+([.][0-9]+)?') OR TRY_CAST(trim(total_amount) AS DECIMAL(10,2)) IS NULL)
  )
),
filled AS (
  SELECT NULL AS batch_id, 'gender' AS column_name, gender AS text, NULL AS number FROM raw_patients
  UNION ALL SELECT NULL, 'birth_date', NULL, epoch(@date[dob]) FROM raw_patients
  UNION ALL SELECT NULL, 'diagnosis_code', diagnosis_code, NULL FROM raw_visits
  UNION ALL SELECT NULL, 'total_amount', NULL, total_amount FROM raw_visits
  UNION ALL SELECT batch_id, 'gender', gender, NULL FROM patient_inserts
  UNION ALL SELECT batch_id, 'birth_date', NULL, epoch(@date[dob]) FROM patient_inserts
  UNION ALL SELECT batch_id, 'diagnosis_code', diagnosis_code, NULL FROM typed
  UNION ALL SELECT batch_id, 'total_amount', NULL, total_amount FROM typed
),
ranked AS (SELECT batch_id, column_name, dense_rank() OVER (PARTITION BY column_name ORDER BY number NULLS FIRST, text NULLS FIRST) AS value FROM filled),
batches AS (SELECT batch_id, column_name, count(*) AS n FROM ranked WHERE batch_id IS NOT NULL GROUP BY ALL),
raw AS (SELECT column_name, value, count(*) FILTER (batch_id IS NULL) AS here FROM ranked GROUP BY ALL),
own AS (SELECT batch_id, column_name, value, count(*) AS here FROM ranked WHERE batch_id IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT b.batch_id, column_name, b.n, sum(r.here) OVER (PARTITION BY b.batch_id, column_name) AS m,
         sum(coalesce(o.here, 0)) OVER w AS in_batch, sum(r.here) OVER w AS in_raw
  FROM batches b JOIN raw r USING (column_name) LEFT JOIN own o USING (batch_id, column_name, value)
  WINDOW w AS (PARTITION BY b.batch_id, column_name ORDER BY value)
)
SELECT batch_id, column_name, n AS batch_rows, max(abs(in_batch / n - in_raw / nullif(m, 0))) AS distance,
       distance > 1.95 * sqrt(1 / n + 1 / nullif(m, 0)) AS drifted
FROM shares GROUP BY batch_id, column_name, n, m
