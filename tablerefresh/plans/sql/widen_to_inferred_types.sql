-- Storage type derived for each legacy_extract column from its own type.
SELECT CAST(ordinal_position AS INTEGER) AS position,
       lower(replace(column_name, ' ', '_')) AS column_name,
       CASE
         WHEN data_type = 'BOOLEAN' THEN 'BOOLEAN'
         WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'BIGINT'
         WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'DOUBLE'
         WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
         WHEN data_type = 'INTERVAL' THEN 'BIGINT'
         ELSE 'NVARCHAR(5000)'
       END AS sql_type
FROM information_schema.columns
WHERE table_name = 'legacy_extract'
ORDER BY position
