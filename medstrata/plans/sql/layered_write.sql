-- Each published relation with its layer, kind and row count.
WITH mart AS (
SELECT * FROM @mart[raw_patients | raw_visits]

)
SELECT 'stg_patients' AS relation, 'stg' AS layer, 'view' AS kind, (SELECT COUNT(*) FROM raw_patients) AS row_count
UNION ALL SELECT 'stg_visits', 'stg', 'view', (SELECT COUNT(*) FROM raw_visits)
UNION ALL SELECT 'fct_patient_summary', 'analytics', 'table', (SELECT COUNT(*) FROM mart)
