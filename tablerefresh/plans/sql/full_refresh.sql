-- The target after a refresh from incident_snapshot, stamped 2024-02-01.
SELECT * REPLACE (TIMESTAMP '2024-02-01 00:00:00' AS refresh_date) FROM incident_snapshot
