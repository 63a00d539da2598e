-- Each declared source: readable, declared columns and types, row count.
WITH declared AS (
  SELECT DISTINCT source_name, table_name, lower(column_name) AS column_name, ordinal, lower(data_type) AS data_type
  FROM source_columns
),
actual AS (
  SELECT table_name, lower(column_name) AS column_name, ordinal_position AS ordinal,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN (SELECT table_name FROM declared)
),
per_table AS (
  SELECT d.source_name, d.table_name,
         EXISTS (SELECT 1 FROM actual a WHERE a.table_name = d.table_name) AS readable,
         (SELECT COUNT(*) FROM declared x WHERE x.table_name = d.table_name) AS n_declared,
         (SELECT COUNT(*) FROM actual a WHERE a.table_name = d.table_name) AS n_actual,
         (SELECT COUNT(*) FROM declared x JOIN actual a
            ON a.table_name = x.table_name AND a.column_name = x.column_name
           AND a.ordinal = x.ordinal AND a.data_type = x.data_type
          WHERE x.table_name = d.table_name) AS n_matching
  FROM (SELECT DISTINCT source_name, table_name FROM declared) d
)
SELECT source_name, table_name, readable,
       readable AND n_declared = n_actual AND n_matching = n_declared AS schema_ok,
       CASE WHEN NOT readable THEN NULL
            WHEN table_name = 'raw_patients' THEN (SELECT COUNT(*) FROM raw_patients)
            WHEN table_name = 'raw_visits' THEN (SELECT COUNT(*) FROM raw_visits) END AS row_count,
       CASE WHEN readable AND n_declared = n_actual AND n_matching = n_declared THEN 'pass' ELSE 'fail' END AS status
FROM per_table
