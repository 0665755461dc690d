WITH used AS (
    SELECT DISTINCT incident_id, lower(trim(name)) AS name
    FROM (SELECT incident_id, circuit_name AS name FROM incident_source
          UNION ALL SELECT incident_id, unnest(string_split(all_circuits_involved, ';')) FROM incident_source)
    WHERE incident_id IS NOT NULL AND trim(name) <> ''
), uses AS (SELECT name, count(*) AS incidents FROM used GROUP BY name)
SELECT a.name, b.name AS other_name, CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance,
    a.incidents, b.incidents AS other_incidents
FROM uses a JOIN uses b ON a.name < b.name AND levenshtein(a.name, b.name) <= 2
