-- Day (DS) or night (NS) shift id of each distinct shift key.
SELECT shift_key,
       CASE WHEN right(shift_key, 2) = 'P1' THEN left(shift_key, 8) || 'DS'
            WHEN right(shift_key, 2) = 'P2' THEN left(shift_key, 8) || 'NS' END AS shift_id
FROM (SELECT DISTINCT shift_key FROM allocations)
