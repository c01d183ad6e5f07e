-- Event traces of sensors other than 47, 88 and 130.
SELECT event_id, kind, sensor, channel, start_time, CAST(coalesce(len(samples), 0) AS INTEGER) AS n_samples
FROM event_traces WHERE sensor NOT IN ('47', '88', '130')
