-- The mart over rows loaded at or before 2026-07-01 00:00:00.
WITH raw_p AS (SELECT * FROM raw_patients WHERE created_at <= TIMESTAMP '2026-07-01 00:00:00'),
raw_v AS (SELECT * FROM raw_visits WHERE created_at <= TIMESTAMP '2026-07-01 00:00:00')
SELECT * FROM @mart[raw_p | raw_v]
