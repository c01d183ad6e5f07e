-- Origin time: mean of pick time minus straight-ray travel time (P 5800, S 3400 m/s).
WITH cur AS (
    SELECT * FROM quake_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) = 1
), f AS (
    SELECT event_id, picks, coalesce(list_filter(origins, lambda o: o.origin_id = preferred_origin_id)[1], origins[1]) AS o
    FROM cur
), a AS (
    SELECT event_id, o, picks, unnest(o.arrivals) AS arr FROM f WHERE o IS NOT NULL
), p AS (
    SELECT event_id, o, arr, list_filter(picks, lambda k: k.pick_id = arr.pick_id)[1] AS pk FROM a
), j AS (
    SELECT p.event_id, epoch_us(pk.time) AS pick_us,
           sqrt(pow(o.x - s.x, 2) + pow(o.y - s.y, 2) + pow(o.z - s.z, 2))
               / CASE arr.phase WHEN 'P' THEN 5800.0 WHEN 'S' THEN 3400.0 END AS tt
    FROM p JOIN sensors s ON s.sensor = pk.sensor
    WHERE pk.time IS NOT NULL AND arr.phase IN ('P', 'S')
)
SELECT event_id, count(*) AS n_arrivals,
       make_timestamp(min(ref) + CAST(floor(avg((pick_us - ref) - tt * 1e6) + 0.5) AS BIGINT)) AS origin_time
FROM (SELECT *, min(pick_us) OVER (PARTITION BY event_id) AS ref FROM j WHERE tt IS NOT NULL)
GROUP BY event_id
