-- Normalised names that two or more incident_source columns share.
WITH names AS (
  SELECT c.column_name AS source_name,
         lower(replace(coalesce(r.target_name, c.column_name), ' ', '_')) AS normalised_name
  FROM information_schema.columns c
  LEFT JOIN column_renames r ON r.source_name = c.column_name
  WHERE c.table_name = 'incident_source'
)
SELECT normalised_name, list_sort(list(source_name)) AS source_names
FROM names
GROUP BY normalised_name
HAVING count(*) > 1
