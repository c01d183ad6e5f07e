-- Blast id: UTC time with a fraction only when non-zero, then '/' and the heading.
WITH b AS (
    SELECT DISTINCT time, location_code AS heading FROM location_measures WHERE location_code IS NOT NULL
), f AS (
    SELECT time, heading, strftime(time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS stamp,
           CAST(epoch_us(time) % 1000000 AS BIGINT) AS us FROM b
)
SELECT time, heading,
       CASE WHEN us <> 0 THEN stamp || '.' || rtrim(lpad(CAST(us AS VARCHAR), 6, '0'), '0') ELSE stamp END
         || '/' || heading AS blast_id
FROM f
