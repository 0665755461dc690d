WITH RECURSIVE links AS (
    SELECT DISTINCT incident_id AS a, CAST(parent_id AS BIGINT) AS b FROM incident_source
    WHERE incident_id IS NOT NULL AND isfinite(parent_id) AND parent_id = floor(parent_id)
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(id, other) AS (
    SELECT DISTINCT incident_id, incident_id FROM incident_source WHERE incident_id IS NOT NULL
    UNION
    SELECT r.id, l.b FROM reached r JOIN both_ways l ON l.a = r.other
)
SELECT id AS incident_id, min(other) AS family_id, count(*) AS family_incidents
FROM reached WHERE other IN (SELECT incident_id FROM incident_source) GROUP BY id
