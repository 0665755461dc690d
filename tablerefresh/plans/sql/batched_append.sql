-- A new target after appending incident_snapshot twice.
SELECT * FROM incident_snapshot
UNION ALL
SELECT * FROM incident_snapshot
