-- Segments with the end point strictly inside the box, excavated within 60 days of the latest.
SELECT * FROM surveys
WHERE to_x > 1000 AND to_x < 2600 AND to_y > 2000 AND to_y < 3300
  AND excavated > (SELECT max(excavated) FROM surveys) - INTERVAL 60 DAY
