-- The incident target after a refresh from legacy_extract: only the stamp
-- is a contract column, one row per source row.
SELECT TIMESTAMP '2024-02-01 00:00:00' AS refresh_date
FROM legacy_extract
