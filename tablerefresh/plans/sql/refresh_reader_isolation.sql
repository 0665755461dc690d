-- Rows per refresh stamp seen by a reader opened before a failed refresh
-- from incident_source and a successful one from incident_snapshot, by a
-- reader opened after the failed one, and by one opened after both.
SELECT 'opened_before_both' AS reader, 'source_failed' AS refresh,
       TIMESTAMP '2024-01-31 00:00:00' AS refresh_date, CAST(count(*) AS BIGINT) AS rows
FROM incident_snapshot
UNION ALL
SELECT 'opened_after_source_refresh', 'source_failed',
       TIMESTAMP '2024-01-31 00:00:00', CAST(count(*) AS BIGINT)
FROM incident_snapshot
UNION ALL
SELECT 'opened_after_snapshot_refresh', 'snapshot_succeeded',
       TIMESTAMP '2024-02-01 00:00:00', CAST(count(*) AS BIGINT)
FROM incident_snapshot
