-- The target after a refresh of legacy_extract with storage types derived
-- from its own column types, stamped 2024-02-01 00:00:00.
SELECT id,
       event_date,
       description,
       CAST(amount AS VARCHAR) AS amount,
       flag,
       CAST(small AS BIGINT) AS small,
       CASE WHEN isnan(ratio) THEN NULL ELSE ratio END AS ratio,
       strftime(day, '%Y-%m-%d') AS day,
       CAST(to_json(tags) AS VARCHAR) AS tags,
       hex(raw) AS raw,
       CASE WHEN detail IS NULL THEN NULL
            ELSE '{' || concat_ws(',',
                   CASE WHEN detail.code IS NOT NULL THEN '"code":' || CAST(to_json(detail.code) AS VARCHAR) END,
                   CASE WHEN detail.level IS NOT NULL THEN '"level":' || CAST(detail.level AS VARCHAR) END) || '}'
       END AS detail,
       TIMESTAMP '2024-02-01 00:00:00' AS refresh_date
FROM legacy_extract
