-- incident_source columns the contract does not know, with the number of
-- rows in which each is not NULL.
SELECT 'modified' AS column_name, CAST(count(modified) AS BIGINT) AS non_null_rows FROM incident_source
UNION ALL
SELECT 'scratch_note', CAST(count(scratch_note) AS BIGINT) FROM incident_source
