-- legacy_extract with timestamps and dates passed through unchanged.
SELECT * FROM legacy_extract
