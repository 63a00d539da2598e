-- Patient ids staged with two or more distinct variants.
WITH s AS (
  SELECT patient_id,
         replace(upper(first_name), 'ẞ', 'SS') || ' ' || replace(upper(last_name), 'ẞ', 'SS') AS full_name,
         gender, CASE WHEN regexp_full_match(trim(dob), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(dob) AS DATE) END AS birth_date
  FROM raw_patients WHERE patient_id IS NOT NULL)
SELECT patient_id, COUNT(DISTINCT (full_name, gender, birth_date)) AS n_variants, COUNT(*) AS n_rows
FROM s GROUP BY patient_id HAVING COUNT(DISTINCT (full_name, gender, birth_date)) >= 2
