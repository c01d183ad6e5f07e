-- Inventory sensors with no chunk ending in the five minutes before the latest chunk end.
WITH a AS (SELECT max(end_time) AS as_of FROM recordings)
SELECT s.sensor FROM sensors s
WHERE s.sensor NOT IN (
    SELECT r.sensor FROM recordings r, a
    WHERE r.end_time > a.as_of - INTERVAL 5 MINUTE AND r.end_time <= a.as_of AND r.sensor IS NOT NULL)
