-- Distinct sensors with an onset in [t, t + 1 s) for every distinct 15Hz-hp onset.
WITH t AS (
    SELECT DISTINCT sensor, on_time FROM sensor_triggers WHERE band = '15Hz-hp' AND on_time IS NOT NULL
)
SELECT a.sensor, a.on_time, count(DISTINCT b.sensor) AS n_sensors
FROM t a JOIN t b ON b.on_time >= a.on_time AND epoch_us(b.on_time) < epoch_us(a.on_time) + 1000000
GROUP BY a.sensor, a.on_time
