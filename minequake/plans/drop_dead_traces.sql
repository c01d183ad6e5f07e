-- Event traces without NaN and with at least one non-zero sample.
SELECT event_id, kind, sensor, channel, start_time, CAST(len(samples) AS INTEGER) AS n_samples
FROM event_traces
WHERE len(list_filter(samples, lambda x: isnan(x))) = 0 AND len(list_filter(samples, lambda x: x <> 0)) > 0
