-- Blasts become underground (local hour in [6,8) or [17,19)) or other blasts.
SELECT event_id, event_type,
       CASE WHEN event_type = 'blast' THEN
            CASE WHEN hour((time_utc AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) IN (6, 7, 17, 18)
                 THEN 'underground blast' ELSE 'other blast' END
            ELSE event_type END AS new_type
FROM event_catalog
