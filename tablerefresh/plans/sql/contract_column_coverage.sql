-- For incident_source and legacy_extract and each contract column: whether
-- the source, after renames, normalisation and the added refresh_date,
-- has a column of exactly that name.
WITH supplied AS (
  SELECT c.table_name AS source_table,
         lower(replace(coalesce(r.target_name, c.column_name), ' ', '_')) AS column_name
  FROM information_schema.columns c
  LEFT JOIN column_renames r ON r.source_name = c.column_name
  WHERE c.table_name IN ('incident_source', 'legacy_extract')
  UNION
  SELECT 'incident_source', 'refresh_date'
  UNION
  SELECT 'legacy_extract', 'refresh_date'
),
sources(source_table) AS (VALUES ('incident_source'), ('legacy_extract'))
SELECT s.source_table,
       k.column_name,
       EXISTS (SELECT 1 FROM supplied x
               WHERE x.source_table = s.source_table AND x.column_name = k.column_name) AS supplied
FROM sources s, column_contract k
