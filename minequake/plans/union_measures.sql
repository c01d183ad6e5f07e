-- Equipment measure rows and location measure rows in one table.
SELECT 'equipment' AS source, a.shift_key, a.time, a.location_code, a.status_code, a.operator_code,
       CAST(NULL AS VARCHAR) AS function, m.measure_code, m.value
FROM alloc_measures m JOIN allocations a USING (allocation_id)
UNION ALL
SELECT 'location', shift_key, time, location_code, 'DRL', CAST(NULL AS VARCHAR), 'Blast', measure_code, value
FROM location_measures
