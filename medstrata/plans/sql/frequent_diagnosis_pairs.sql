-- Codes that at least one percent of coded patients have together.
WITH parts AS (
  SELECT DISTINCT patient_id, upper(trim(unnest(string_split(diagnosis_code, ';')))) AS part FROM raw_visits WHERE patient_id IS NOT NULL
),
has AS (
  SELECT DISTINCT patient_id, CASE WHEN length(part) > 3 THEN part[1:3] || '.' || ltrim(part[4:], '.') ELSE part END AS code
  FROM parts WHERE regexp_full_match(part, '[A-Z][0-9][0-9A-Z](\.?[0-9A-Z]{1,4})?')
),
each AS (SELECT code, COUNT(*) AS patients FROM has GROUP BY code),
both_codes AS (
  SELECT a.code AS code_a, b.code AS code_b, COUNT(*) AS patients
  FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, p.patients, a.patients AS patients_a, b.patients AS patients_b
FROM both_codes p JOIN each a ON a.code = code_a JOIN each b ON b.code = code_b
WHERE 100 * p.patients >= (SELECT COUNT(DISTINCT patient_id) FROM has)
