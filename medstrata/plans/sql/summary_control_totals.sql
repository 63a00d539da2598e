-- One row of reconciliation totals over the mart.
WITH mart AS (
SELECT * FROM @mart[raw_patients | raw_visits]
)
SELECT COUNT(*) AS summary_rows,
       COUNT(*) FILTER (WHERE total_visits = 0) AS zero_visit_rows,
       COUNT(*) FILTER (WHERE full_name IS NULL) AS null_full_name,
       COUNT(*) FILTER (WHERE birth_date IS NULL) AS null_birth_date,
       CAST(COALESCE(SUM(total_visits), 0) AS BIGINT) AS sum_visits,
       CAST(COALESCE(SUM(total_spent), 0) AS DECIMAL(30,2)) AS sum_spent,
       COUNT(*) FILTER (WHERE patient_id IS NULL) AS null_patient_id,
       (SELECT COUNT(*) FROM (SELECT patient_id FROM mart WHERE patient_id IS NOT NULL
                              GROUP BY patient_id HAVING COUNT(*) > 1)) AS duplicate_ids
FROM mart
