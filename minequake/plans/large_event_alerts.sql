-- Alerts for accepted seismic events of the last hour before the latest event.
WITH a AS (SELECT max(time_utc) AS as_of FROM event_catalog), e AS (
    SELECT c.*, (CASE WHEN magnitude >= 0 THEN 1 ELSE 0 END + CASE WHEN magnitude >= 1 THEN 1 ELSE 0 END
                 + CASE WHEN magnitude >= 2 THEN 1 ELSE 0 END) - 1 AS alert_level
    FROM event_catalog c, a
    WHERE status = 'accepted' AND event_type = 'seismic event' AND magnitude IS NOT NULL
      AND time_utc > a.as_of - INTERVAL 3600 SECOND AND time_utc <= a.as_of
)
SELECT event_id, time_utc, magnitude, CAST(alert_level AS INTEGER) AS alert_level,
       ['moderate', 'large', 'major'][alert_level + 1] AS label,
       'Seismic event M' || printf('%.1f', magnitude) || ' (' || ['moderate', 'large', 'major'][alert_level + 1] || ')' AS subject
FROM e WHERE alert_level >= 0
