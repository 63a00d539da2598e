-- Birth years shared by ten patients, then decades shared by ten of those left over.
WITH source AS (
  SELECT *, year(latest_visit_date) AS last_visit_year, printf('%04d', year(birth_date)) AS born
  FROM @mart[raw_patients | raw_visits] WHERE patient_id IS NOT NULL
),
sized AS (SELECT s.*, (SELECT count(DISTINCT patient_id) FROM source o WHERE o.gender IS NOT DISTINCT FROM s.gender AND o.born IS NOT DISTINCT FROM s.born AND o.last_visit_year IS NOT DISTINCT FROM s.last_visit_year) AS n FROM source s),
rest AS (SELECT *, left(born, 3) || '0s' AS decade FROM sized WHERE n < 10),
rest_sized AS (SELECT r.*, (SELECT count(DISTINCT patient_id) FROM rest o WHERE o.gender IS NOT DISTINCT FROM r.gender AND o.decade IS NOT DISTINCT FROM r.decade AND o.last_visit_year IS NOT DISTINCT FROM r.last_visit_year) AS m FROM rest r)
SELECT gender, born AS birth_period, last_visit_year, total_visits, total_spent FROM sized WHERE n >= 10
UNION ALL
SELECT gender, decade, last_visit_year, total_visits, total_spent FROM rest_sized WHERE m >= 10
