-- Rows a load of incident_source reads and writes.
SELECT CAST(count(*) AS BIGINT) AS rows_read FROM incident_source
