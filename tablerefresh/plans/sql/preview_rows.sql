-- First five rows of the renamed, stamped incident_source, ordered by
-- incident_id and then every other column, NULLs last.
SELECT * FROM (
  SELECT * RENAME (occurred_at AS date_time, ils_number AS ils_no),
         TIMESTAMP '2024-02-01 00:00:00' AS refresh_date
  FROM incident_source
)
ORDER BY ALL NULLS LAST
LIMIT 5
