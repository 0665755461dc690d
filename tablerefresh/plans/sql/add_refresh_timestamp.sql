-- The renamed incident_source with refresh_date set to the stamp.
SELECT * RENAME (occurred_at AS date_time, ils_number AS ils_no),
       TIMESTAMP '2024-02-01 00:00:00' AS refresh_date
FROM incident_source
