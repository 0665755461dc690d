-- incident_source with renamed, normalised (already lower-case) names.
SELECT * RENAME (occurred_at AS date_time, ils_number AS ils_no) FROM incident_source
