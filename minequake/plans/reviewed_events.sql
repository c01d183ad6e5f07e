-- Current events whose chosen origin is not automatic and has arrivals.
WITH cur AS (
    SELECT * FROM quake_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) = 1
), f AS (
    SELECT event_id, coalesce(list_filter(origins, lambda o: o.origin_id = preferred_origin_id)[1], origins[1]) AS o FROM cur
)
SELECT event_id, o.origin_id AS origin_id, o.evaluation_mode AS evaluation_mode,
       CAST(len(o.arrivals) AS INTEGER) AS n_arrivals
FROM f WHERE o.evaluation_mode <> 'automatic' AND coalesce(len(o.arrivals), 0) > 0
