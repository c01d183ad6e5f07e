-- Cycles per heading: a drilling row 15 h or more after the previous one starts a cycle;
-- the last cycle ends at the latest allocation time.
WITH d AS (
    SELECT DISTINCT location_code AS heading, time FROM allocations
    WHERE lower(status_code) = 'drl' AND location_code IS NOT NULL
), s AS (
    SELECT heading, time AS start_time,
           lag(time) OVER (PARTITION BY heading ORDER BY time) AS prev
    FROM d
), starts AS (
    SELECT heading, start_time FROM s
    WHERE prev IS NULL OR epoch_us(start_time) - epoch_us(prev) >= CAST(54000000000 AS BIGINT)
)
SELECT heading, start_time,
       coalesce(lead(start_time) OVER w, (SELECT max(time) FROM allocations)) AS end_time,
       CASE WHEN lead(start_time) OVER w IS NULL THEN 'Last Cycle' ELSE 'Past' END AS last_cycle
FROM starts
WINDOW w AS (PARTITION BY heading ORDER BY start_time)
