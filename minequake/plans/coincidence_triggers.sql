-- Chains of overlapping 15Hz-hp intervals (at most 3 s long) covering at least five sensors.
WITH t AS (
    SELECT DISTINCT * FROM sensor_triggers
    WHERE band = '15Hz-hp' AND on_time IS NOT NULL AND off_time IS NOT NULL
      AND epoch_us(off_time) - epoch_us(on_time) <= 3000000
), f AS (
    SELECT *, max(off_time) OVER (ORDER BY on_time, off_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM t
), g AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR on_time > reach THEN 1 ELSE 0 END)
                  OVER (ORDER BY on_time, off_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
    FROM f
)
SELECT min(on_time) AS start_time, max(off_time) AS end_time, count(DISTINCT sensor) AS n_sensors,
       count(*) AS n_triggers
FROM g GROUP BY chain HAVING count(DISTINCT sensor) >= 5
