-- legacy_extract with NaN turned into NULL; nothing else changes.
SELECT * REPLACE (CASE WHEN isnan(ratio) THEN NULL ELSE ratio END AS ratio)
FROM legacy_extract
