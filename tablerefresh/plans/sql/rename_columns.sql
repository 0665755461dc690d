-- incident_source with the two exact renames applied.
SELECT * RENAME (occurred_at AS date_time, ils_number AS ils_no) FROM incident_source
