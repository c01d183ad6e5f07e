-- The 100 latest catalog events, ranked from 1 (ties by id).
SELECT CAST(row_number() OVER (ORDER BY time_utc DESC NULLS LAST, event_id) AS INTEGER) AS rank, event_id, time_utc
FROM event_catalog
ORDER BY time_utc DESC NULLS LAST, event_id LIMIT 100
