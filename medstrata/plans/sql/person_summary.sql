-- People as everything reachable over equal normal ids and equal names with birth dates.
WITH RECURSIVE ids AS (
  SELECT DISTINCT patient_id, replace(upper(trim(patient_id)), 'ẞ', 'SS') AS id,
         replace(upper(trim(first_name)), 'ẞ', 'SS') AS first_name, replace(upper(trim(last_name)), 'ẞ', 'SS') AS last_name, @date[dob] AS born
  FROM raw_patients WHERE patient_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM ids a JOIN ids b USING (first_name, last_name, born)
  WHERE first_name <> '' AND last_name <> '' AND a.id <> b.id
),
reach AS (
  SELECT DISTINCT id AS a, id AS b FROM ids
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
),
persons AS (SELECT a AS id, min(b) AS person FROM reach GROUP BY a),
named AS (SELECT person, min(patient_id) AS person_id, count(DISTINCT patient_id) AS n_ids FROM ids JOIN persons USING (id) GROUP BY person),
visits AS (
  SELECT person, count(visit_id) AS visits, sum(total_amount) AS spent, max(@date[visit_date]) AS latest
  FROM raw_visits v JOIN persons p ON p.id = replace(upper(trim(v.patient_id)), 'ẞ', 'SS') GROUP BY person
)
SELECT person_id, n_ids, coalesce(visits, 0) AS total_visits, CAST(coalesce(spent, 0) AS DECIMAL(20,2)) AS total_spent, latest AS latest_visit_date
FROM named LEFT JOIN visits USING (person)
