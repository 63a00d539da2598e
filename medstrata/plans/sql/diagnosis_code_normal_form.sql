-- Visits and spend per diagnosis code in normal form.
WITH parts AS (
  SELECT visit_id, total_amount, diagnosis_code,
         unnest(list_distinct(list_filter(list_transform(string_split(diagnosis_code, ';'), lambda x:
           CASE WHEN regexp_full_match(upper(trim(x)), '[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?') THEN upper(trim(x))
                WHEN regexp_full_match(upper(trim(x)), '[A-Z][0-9][0-9A-Z][0-9A-Z]{1,4}')
                  THEN substr(upper(trim(x)), 1, 3) || '.' || substr(upper(trim(x)), 4, 4)
           END), lambda y: y IS NOT NULL))) AS code
  FROM raw_visits WHERE diagnosis_code IS NOT NULL
)
SELECT code, COUNT(*) AS visit_rows, COUNT(visit_id) AS visits,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_amount,
       COUNT(DISTINCT diagnosis_code) AS spellings
FROM parts GROUP BY code
