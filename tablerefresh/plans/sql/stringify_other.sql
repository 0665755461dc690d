-- legacy_extract with arrays and structs as JSON (NULL fields left out) and
-- binary as upper-case hex.
SELECT * REPLACE (
  CAST(to_json(tags) AS VARCHAR) AS tags,
  hex(raw) AS raw,
  CASE WHEN detail IS NULL THEN NULL
       ELSE '{' || concat_ws(',',
              CASE WHEN detail.code IS NOT NULL THEN '"code":' || CAST(to_json(detail.code) AS VARCHAR) END,
              CASE WHEN detail.level IS NOT NULL THEN '"level":' || CAST(detail.level AS VARCHAR) END) || '}'
  END AS detail)
FROM legacy_extract
