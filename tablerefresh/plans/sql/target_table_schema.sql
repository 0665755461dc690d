-- Definition of the target a first refresh of incident_source creates:
-- normalised source names known to the contract, in source order, then
-- refresh_date, with type, length and nullability from the contract.
WITH names AS (
  SELECT c.ordinal_position AS pos,
         lower(replace(coalesce(r.target_name, c.column_name), ' ', '_')) AS column_name
  FROM information_schema.columns c
  LEFT JOIN column_renames r ON r.source_name = c.column_name
  WHERE c.table_name = 'incident_source'
  UNION ALL
  SELECT 1000000, 'refresh_date'
)
SELECT CAST(row_number() OVER (ORDER BY n.pos) AS INTEGER) AS position,
       k.column_name,
       k.spark_type,
       k.max_length,
       k.nullable
FROM names n
JOIN column_contract k ON k.column_name = n.column_name
ORDER BY position
