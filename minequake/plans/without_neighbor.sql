-- Current upstream events with no catalog event within 0.5 s.
WITH cur AS (
    SELECT * FROM quake_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) = 1
), f AS (
    SELECT event_id, coalesce(list_filter(origins, lambda o: o.origin_id = preferred_origin_id)[1], origins[1]).time AS time_utc
    FROM cur
)
SELECT event_id, time_utc FROM f
WHERE time_utc IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM event_catalog c WHERE abs(epoch_us(c.time_utc) - epoch_us(f.time_utc)) <= 500000)
