WITH e AS (
  SELECT date_trunc('month', time_utc AT TIME ZONE 'UTC' + INTERVAL 8 HOUR)::DATE AS month,
         (round(magnitude, 2)::DECIMAL(12, 2) * 100)::BIGINT AS cents
  FROM event_catalog
  WHERE status = 'accepted' AND event_type = 'seismic event' AND magnitude IS NOT NULL
), bins AS (
  SELECT month, floor(cents / 10.0)::BIGINT AS k, count(*) AS n FROM e GROUP BY 1, 2
), fullest AS (
  SELECT month, k FROM bins QUALIFY row_number() OVER (PARTITION BY month ORDER BY n DESC, k) = 1
), complete AS (
  SELECT month, any_value(k) / 10.0::DOUBLE AS completeness, count(*) AS n_complete, avg(cents) / 100 AS mean_magnitude,
         CASE WHEN max(cents) > 10 * any_value(k) THEN log10(exp(1)) / (avg(cents) / 100 - any_value(k) / 10.0::DOUBLE) END AS b_value
  FROM e JOIN fullest USING (month) WHERE cents >= 10 * k GROUP BY month
)
SELECT month, (SELECT count(*) FROM e WHERE e.month = c.month) AS n_events, completeness, n_complete, mean_magnitude, b_value,
       log10(n_complete) + b_value * completeness AS a_value
FROM complete c
