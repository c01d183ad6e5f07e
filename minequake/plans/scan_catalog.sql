-- Seismic events with status accepted or rejected, any time and mode.
SELECT event_id, time_utc, event_type, status, evaluation_mode, magnitude
FROM event_catalog
WHERE event_type = 'seismic event' AND status IN ('accepted', 'rejected')
