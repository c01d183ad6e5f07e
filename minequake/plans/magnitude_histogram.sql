-- Accepted seismic events per local (UTC+08:00) day in four magnitude classes,
-- with every day between the first and last occupied day present.
WITH ev AS (
    SELECT CAST((time_utc AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS d, magnitude
    FROM event_catalog
    WHERE status = 'accepted' AND event_type = 'seismic event' AND magnitude IS NOT NULL
), counts AS (
    SELECT d AS bin_start,
           count(*) FILTER (WHERE magnitude < -1) AS below_minus1,
           count(*) FILTER (WHERE magnitude >= -1 AND magnitude < 0) AS minus1_to_0,
           count(*) FILTER (WHERE magnitude >= 0 AND magnitude < 1) AS zero_to_1,
           count(*) FILTER (WHERE magnitude >= 1) AS one_and_up
    FROM ev GROUP BY d
), cal AS (
    SELECT CAST(unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 1 DAY)) AS DATE) AS bin_start
    FROM counts
)
SELECT cal.bin_start,
       coalesce(below_minus1, 0) AS below_minus1, coalesce(minus1_to_0, 0) AS minus1_to_0,
       coalesce(zero_to_1, 0) AS zero_to_1, coalesce(one_and_up, 0) AS one_and_up,
       coalesce(below_minus1, 0) + coalesce(minus1_to_0, 0) + coalesce(zero_to_1, 0)
         + coalesce(one_and_up, 0) AS total
FROM cal LEFT JOIN counts USING (bin_start)
