-- The target after a refresh from incident_snapshot and a failed one from
-- incident_source: the rows of the first refresh.
SELECT * REPLACE (TIMESTAMP '2024-02-01 00:00:00' AS refresh_date) FROM incident_snapshot
