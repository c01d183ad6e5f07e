-- Differences between the flattened upstream event and the catalog row per id.
WITH cur AS (
    SELECT * FROM quake_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) = 1
), u AS (
    SELECT event_id,
           coalesce(list_filter(origins, lambda o: o.origin_id = preferred_origin_id)[1], origins[1]) AS o,
           coalesce(list_filter(magnitudes, lambda m: m.magnitude_id = preferred_magnitude_id)[1], magnitudes[-1]).mag AS mag
    FROM cur
)
SELECT coalesce(u.event_id, c.event_id) AS event_id,
       CASE WHEN u.event_id IS NOT NULL AND c.event_id IS NOT NULL THEN 'both'
            WHEN u.event_id IS NOT NULL THEN 'upstream_only' ELSE 'local_only' END AS side,
       CASE WHEN u.event_id IS NOT NULL AND c.event_id IS NOT NULL
            THEN (epoch_us(c.time_utc) - epoch_us(u.o.time)) / 1e6 END AS dt_seconds,
       CASE WHEN u.event_id IS NOT NULL AND c.event_id IS NOT NULL
            THEN sqrt(pow(c.x - u.o.x, 2) + pow(c.y - u.o.y, 2) + pow(c.z - u.o.z, 2)) END AS shift_m,
       CASE WHEN u.event_id IS NOT NULL AND c.event_id IS NOT NULL THEN c.magnitude - u.mag END AS dmag
FROM u FULL OUTER JOIN event_catalog c ON u.event_id = c.event_id
