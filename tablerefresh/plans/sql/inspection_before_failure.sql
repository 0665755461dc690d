WITH incidents AS (
    SELECT row_number() OVER () AS n, * FROM incident_snapshot
), texts AS (
    SELECT n, date_time, lower(trim(unnest([adi_ati, last_plp, oh_ir_date, eoi_date, last_eoi, last_ipi, lsi, last_odi_udi]))) AS t
    FROM incidents
), dates AS (
    SELECT n, date_time, CAST(CASE
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d{2}-[a-z]{3}-\d{2}') THEN try_strptime(t[1:7] || '20' || t[8:9], '%d-%b-%Y')
        WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d') END AS DATE) AS d
    FROM texts
), latest AS (
    SELECT n, max(d) AS last_inspected FROM dates WHERE d <= CAST(date_time AS DATE) GROUP BY n
)
SELECT incident_id, date_time, last_inspected,
    CAST(date_diff('day', last_inspected, CAST(date_time AS DATE)) AS INTEGER) AS days_before
FROM incidents LEFT JOIN latest USING (n)
