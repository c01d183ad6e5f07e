-- Monthly (UTC+08:00) rounds, advance and explosive per heading.
WITH adv AS (
    SELECT location_code AS heading,
           CAST(date_trunc('month', (time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) AS DATE) AS month,
           count(value) FILTER (WHERE measure_code = 'FULL_ROUND') AS full_rounds,
           count(value) FILTER (WHERE measure_code = 'STRIP') AS strips,
           count(value) FILTER (WHERE measure_code = 'SAFETY_BAY') AS safety_bays,
           sum(value) FILTER (WHERE measure_code IN ('FULL_ROUND', 'STRIP', 'SAFETY_BAY')) AS advance_m
    FROM location_measures WHERE location_code IS NOT NULL GROUP BY ALL
), ex AS (
    SELECT a.location_code AS heading,
           CAST(date_trunc('month', (a.time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) AS DATE) AS month,
           sum(m.value) AS explosive_kg
    FROM (SELECT DISTINCT * FROM alloc_measures WHERE measure_code = 'EXPLOSIVE_KG') m
    JOIN allocations a USING (allocation_id) WHERE a.location_code IS NOT NULL GROUP BY ALL
)
SELECT coalesce(adv.heading, ex.heading) AS heading, coalesce(adv.month, ex.month) AS month,
       coalesce(full_rounds, 0) AS full_rounds, coalesce(strips, 0) AS strips,
       coalesce(safety_bays, 0) AS safety_bays, coalesce(advance_m, 0.0) AS advance_m,
       coalesce(explosive_kg, 0.0) AS explosive_kg
FROM adv FULL OUTER JOIN ex ON adv.heading = ex.heading AND adv.month = ex.month
