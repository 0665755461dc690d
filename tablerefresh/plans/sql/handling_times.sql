WITH entries AS (
    SELECT DISTINCT incident_id, nullif(lower(trim(uge_category)), '') AS category,
        nullif(lower(trim(switching_center)), '') AS center, occurred_at, completed
    FROM incident_source WHERE incident_id IS NOT NULL
), leveled AS (
    SELECT 'both' AS level, category, center, occurred_at, completed FROM entries
    UNION ALL SELECT 'category', category, NULL, occurred_at, completed FROM entries
    UNION ALL SELECT 'center', NULL, center, occurred_at, completed FROM entries
    UNION ALL SELECT 'all', NULL, NULL, occurred_at, completed FROM entries
), timed AS (
    SELECT *, CASE WHEN completed >= occurred_at
                   THEN (epoch_us(completed) - epoch_us(occurred_at)) / 3600000000.0 END AS hours
    FROM leveled
), ranked AS (
    SELECT *, count(hours) OVER (PARTITION BY level, category, center ORDER BY hours NULLS LAST) AS so_far,
        count(hours) OVER (PARTITION BY level, category, center) AS total
    FROM timed
)
SELECT level, category, center, count(*) AS entries, count(*) - count(completed) AS unfinished,
    min(hours) FILTER (2 * so_far >= total) AS median_hours, min(hours) FILTER (10 * so_far >= 9 * total) AS p90_hours
FROM ranked GROUP BY level, category, center
