-- The renamed, stamped incident_source without the two columns the
-- contract does not know.
SELECT * EXCLUDE (modified, scratch_note) RENAME (occurred_at AS date_time, ils_number AS ils_no),
       TIMESTAMP '2024-02-01 00:00:00' AS refresh_date
FROM incident_source
