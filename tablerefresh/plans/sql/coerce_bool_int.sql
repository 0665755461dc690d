-- legacy_extract with every integer column widened to BIGINT.
SELECT * REPLACE (CAST(id AS BIGINT) AS id, CAST(small AS BIGINT) AS small)
FROM legacy_extract
