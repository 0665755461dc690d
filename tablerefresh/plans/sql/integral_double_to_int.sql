-- incident_source rows whose parent_id, saidi_rank and install_year are each
-- NULL, NaN or a whole number within 32 bits, with those columns as INTEGER.
SELECT incident_id,
       CAST(CASE WHEN isnan(parent_id) THEN NULL ELSE parent_id END AS INTEGER) AS parent_id,
       CAST(CASE WHEN isnan(saidi_rank) THEN NULL ELSE saidi_rank END AS INTEGER) AS saidi_rank,
       CAST(CASE WHEN isnan(install_year) THEN NULL ELSE install_year END AS INTEGER) AS install_year
FROM incident_source
WHERE (parent_id IS NULL OR isnan(parent_id)
       OR (parent_id = floor(parent_id) AND parent_id BETWEEN -2147483648 AND 2147483647))
  AND (saidi_rank IS NULL OR isnan(saidi_rank)
       OR (saidi_rank = floor(saidi_rank) AND saidi_rank BETWEEN -2147483648 AND 2147483647))
  AND (install_year IS NULL OR isnan(install_year)
       OR (install_year = floor(install_year) AND install_year BETWEEN -2147483648 AND 2147483647))
