-- Chainage per record; nulls filled by the heading's running max and min up to that time.
WITH r AS (
    SELECT a.allocation_id, a.location_code AS heading, a.time, m.value AS chainage
    FROM (SELECT DISTINCT * FROM alloc_measures WHERE measure_code = 'CHAINAGE') m
    JOIN allocations a USING (allocation_id)
    WHERE a.location_code IS NOT NULL
)
SELECT allocation_id, heading, time, chainage,
       coalesce(chainage, max(chainage) OVER w) AS max_chainage,
       coalesce(chainage, min(chainage) OVER w) AS min_chainage
FROM r
WINDOW w AS (PARTITION BY heading ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
