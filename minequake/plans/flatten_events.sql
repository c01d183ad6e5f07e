-- Current upstream versions flattened: preferred (else first) origin and
-- preferred (else last) magnitude.
WITH cur AS (
    SELECT * FROM quake_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) = 1
), pick AS (
    SELECT event_id, event_type,
           coalesce(list_filter(origins, lambda o: o.origin_id = preferred_origin_id)[1], origins[1]) AS o,
           coalesce(list_filter(magnitudes, lambda m: m.magnitude_id = preferred_magnitude_id)[1], magnitudes[-1]) AS m
    FROM cur
)
SELECT event_id, event_type, o.time AS time_utc, o.x AS x, o.y AS y, o.z AS z,
       o.evaluation_mode AS evaluation_mode, o.evaluation_status AS evaluation_status,
       m.mag AS magnitude, m.magnitude_type AS magnitude_type,
       CAST(coalesce(len(o.arrivals), 0) AS INTEGER) AS n_arrivals
FROM pick
