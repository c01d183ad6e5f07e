-- One drilling record per heading and time: the smallest allocation id.
SELECT allocation_id, location_code AS heading, time, equipment_code
FROM allocations
WHERE lower(status_code) = 'drl' AND location_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_code, time ORDER BY allocation_id) = 1
