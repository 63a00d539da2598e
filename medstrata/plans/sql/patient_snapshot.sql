-- A record begins with a load whose predecessor for the same id lacks it, and ends with the next load that lacks it.
WITH held AS (
  SELECT DISTINCT patient_id, load,
         {'patient_id': patient_id, 'first_name': replace(upper(first_name), 'ẞ', 'SS'),
          'last_name': replace(upper(last_name), 'ẞ', 'SS'), 'gender': gender, 'birth_date': @date[dob]}::VARCHAR AS name,
         replace(upper(first_name), 'ẞ', 'SS') AS first_name, replace(upper(last_name), 'ẞ', 'SS') AS last_name,
         gender, @date[dob] AS birth_date
  FROM (
    SELECT -1 AS load, patient_id, first_name, last_name, gender, dob FROM raw_patients
    UNION ALL
    SELECT batch_id, patient_id, first_name, last_name, gender, dob FROM patient_inserts
  )
  WHERE patient_id IS NOT NULL
),
loads AS (
  SELECT patient_id, load, lag(load) OVER (PARTITION BY patient_id ORDER BY load) AS before
  FROM (SELECT DISTINCT patient_id, load FROM held)
),
lacking AS (
  SELECT name, load FROM (SELECT DISTINCT patient_id, name FROM held) JOIN loads USING (patient_id)
  EXCEPT
  SELECT name, load FROM held
)
SELECT held.patient_id, first_name, last_name, gender, birth_date,
       nullif(held.load, -1) AS from_batch,
       (SELECT min(lacking.load) FROM lacking WHERE lacking.name = held.name AND lacking.load > held.load) AS to_batch
FROM held JOIN loads ON loads.patient_id = held.patient_id AND loads.load = held.load
WHERE loads.before IS NULL OR (held.name, loads.before) IN (SELECT (name, load) FROM lacking)
