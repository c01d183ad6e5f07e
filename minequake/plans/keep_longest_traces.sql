-- Traces as long as the longest of their event and kind.
SELECT event_id, kind, sensor, channel, start_time, CAST(len(samples) AS INTEGER) AS n_samples
FROM event_traces
QUALIFY len(samples) = max(len(samples)) OVER (PARTITION BY event_id, kind)
