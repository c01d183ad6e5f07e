-- Upstream event ids not present in the local catalog.
SELECT DISTINCT q.event_id
FROM quake_events q
WHERE q.event_id NOT IN (SELECT event_id FROM event_catalog WHERE event_id IS NOT NULL)
