SELECT CAST(id AS INTEGER) AS incident_id, CAST(event_date AS TIMESTAMP) AS date_time, description AS comments,
    TIMESTAMP '2024-02-01 00:00:00' AS refresh_date
FROM legacy_extract
WHERE id BETWEEN -2147483648 AND 2147483647
    AND coalesce(length(description) <= (SELECT max_length FROM column_contract WHERE column_name = 'comments'), true)
