WITH entries AS (
    SELECT DISTINCT incident_id, lower(trim(circuit_name)) AS circuit, occurred_at,
        list_sort(list_distinct(list_filter(string_split_regex(lower(comments), '[ \t\r\n]+'), lambda w: w <> ''))) AS words
    FROM incident_source
    WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL AND trim(circuit_name) <> '' AND comments IS NOT NULL
), pairs AS (
    SELECT a.incident_id, b.incident_id AS other_incident_id, len(list_intersect(a.words, b.words)) AS shared,
        len(a.words) + len(b.words) AS words
    FROM entries a JOIN entries b ON a.circuit = b.circuit AND a.incident_id < b.incident_id
        AND b.occurred_at BETWEEN a.occurred_at - INTERVAL 24 HOURS AND a.occurred_at + INTERVAL 24 HOURS
    WHERE len(a.words) > 0 AND len(b.words) > 0
)
SELECT incident_id, other_incident_id, max(shared / (words - shared)) AS similarity
FROM pairs WHERE 100 * shared >= 80 * (words - shared) GROUP BY ALL
