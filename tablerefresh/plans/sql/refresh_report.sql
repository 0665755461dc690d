-- Report of a refresh from incident_snapshot: rows loaded and the stamp.
SELECT CAST(count(*) AS BIGINT) AS rows_loaded,
       TIMESTAMP '2024-02-01 00:00:00' AS refreshed_at
FROM incident_snapshot
