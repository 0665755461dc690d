WITH incidents AS (
    SELECT nullif(lower(trim(circuit_name)), '') AS circuit, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
        incident_id, max(interruptions) AS interruptions
    FROM incident_source WHERE incident_id IS NOT NULL GROUP BY ALL
), months AS (
    SELECT circuit, month, count(*) AS incidents, CAST(sum(interruptions) AS BIGINT) AS interruptions
    FROM incidents GROUP BY ALL
)
SELECT m.circuit, m.month, m.incidents, m.interruptions,
    CASE WHEN m.month IS NOT NULL THEN coalesce(e.incidents, 0) END AS incidents_year_before
FROM months m LEFT JOIN months e
    ON e.circuit IS NOT DISTINCT FROM m.circuit AND e.month = m.month - INTERVAL 1 YEAR
