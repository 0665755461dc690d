WITH spans AS (
    SELECT lower(trim(circuit_name)) AS circuit, incident_id, min(occurred_at) AS since,
        CASE WHEN count(completed) = count(*) THEN max(completed) ELSE TIMESTAMP '9999-12-31' END AS until
    FROM incident_source
    WHERE incident_id IS NOT NULL AND occurred_at IS NOT NULL AND trim(circuit_name) <> ''
    GROUP BY ALL HAVING until > since
), at_start AS (
    SELECT a.circuit, a.incident_id, a.since, count(*) AS open_then,
        count(*) FILTER (WHERE b.since < a.since OR b.incident_id < a.incident_id) AS pairs
    FROM spans a JOIN spans b ON a.circuit = b.circuit AND b.since <= a.since AND b.until > a.since
    GROUP BY ALL
)
SELECT circuit, count(*) AS incidents, CAST(sum(pairs) AS BIGINT) AS overlapping_pairs, max(open_then) AS peak_open,
    arg_max(since, (open_then, -epoch_us(since))) AS peak_at
FROM at_start GROUP BY circuit
