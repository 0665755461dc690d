-- A target loaded with incident_snapshot, then emptied and loaded again.
SELECT * FROM incident_snapshot
