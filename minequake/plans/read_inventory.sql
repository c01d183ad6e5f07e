-- One row per sensor and real channel, with the type lower-cased and trimmed.
WITH s AS (
    SELECT *, list_filter(channels, lambda c: c.code IS NOT NULL) AS real FROM sensors
), e AS (
    SELECT s.*, unnest(range(1, len(real) + 1)) AS channel_index FROM s
)
SELECT sensor, trim(lower(type)) AS type, motion, x, y, z, CAST(len(real) AS INTEGER) AS n_channels,
       CAST(channel_index AS INTEGER) AS channel_index, real[channel_index].code AS channel,
       real[channel_index].cx AS cx, real[channel_index].cy AS cy, real[channel_index].cz AS cz, gain, sensitivity
FROM e
