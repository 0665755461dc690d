-- Each incident_source column in order: its name as read, its name after the
-- renames, spaces to '_' and lower case, its Spark type, and whether the
-- contract knows the normalised name.
WITH cols AS (
  SELECT c.ordinal_position AS pos,
         c.column_name AS source_name,
         lower(replace(coalesce(r.target_name, c.column_name), ' ', '_')) AS column_name,
         c.data_type
  FROM information_schema.columns c
  LEFT JOIN column_renames r ON r.source_name = c.column_name
  WHERE c.table_name = 'incident_source'
)
SELECT CAST(pos AS INTEGER) AS position,
       source_name,
       cols.column_name,
       CASE data_type
         WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int'
         WHEN 'DOUBLE' THEN 'double'
         WHEN 'VARCHAR' THEN 'string'
         WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         WHEN 'BOOLEAN' THEN 'boolean'
         ELSE lower(data_type)
       END AS spark_type,
       k.column_name IS NOT NULL AS in_contract
FROM cols
LEFT JOIN column_contract k ON k.column_name = cols.column_name
ORDER BY position
