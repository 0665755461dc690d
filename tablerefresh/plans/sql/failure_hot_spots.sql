WITH places AS (
    SELECT DISTINCT incident_id, lat, long FROM incident_source
    WHERE incident_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180
)
SELECT a.incident_id, a.lat, a.long, count(DISTINCT b.incident_id) - 1 AS nearby_incidents
FROM places a JOIN places b ON abs(a.lat - b.lat) < 0.01 AND 2 * 6371.0088 * asin(sqrt(least(1,
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + pow(sin(radians(a.long - b.long) / 2), 2) * (cos(radians(a.lat)) * cos(radians(b.lat)))))) <= 1
GROUP BY ALL
