-- Hourly trigger counts per sensor and band, the band's network median and a chatter flag.
WITH c AS (
    SELECT sensor, band, date_trunc('hour', on_time AT TIME ZONE 'UTC') AS hour, count(*) AS n_triggers
    FROM (SELECT DISTINCT * FROM sensor_triggers) GROUP BY ALL
), m AS (
    SELECT band, hour, median(n_triggers) AS network_median FROM c GROUP BY ALL
)
SELECT c.sensor, c.band, c.hour, c.n_triggers, CAST(m.network_median AS DOUBLE) AS network_median,
       c.n_triggers > 5 * m.network_median AS chatter
FROM c JOIN m USING (band, hour)
