WITH events AS (
    SELECT DISTINCT incident_id, lower(trim(circuit_name)) AS circuit, occurred_at
    FROM incident_source
    WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL AND trim(circuit_name) <> ''
), earlier AS (
    SELECT e.incident_id, e.circuit, e.occurred_at, p.occurred_at AS previous_at, p.incident_id AS previous_incident_id,
        row_number() OVER (PARTITION BY e.incident_id, e.circuit, e.occurred_at
                           ORDER BY p.occurred_at DESC NULLS LAST, p.incident_id) AS place
    FROM events e LEFT JOIN events p
        ON p.circuit = e.circuit AND p.occurred_at < e.occurred_at AND p.incident_id <> e.incident_id
)
SELECT incident_id, circuit, occurred_at, previous_at, previous_incident_id,
    CAST(date_diff('day', previous_at, occurred_at) AS INTEGER) AS days_between
FROM earlier WHERE place = 1
