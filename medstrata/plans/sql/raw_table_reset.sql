-- Every declared raw table, empty, with its declared schema.
SELECT DISTINCT table_name, CAST(0 AS BIGINT) AS row_count, true AS schema_ok FROM source_columns
