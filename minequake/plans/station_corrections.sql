WITH cur AS (
  SELECT event_id, arg_max(preferred_origin_id, modified_at) AS pid, arg_max(origins, modified_at) AS origins,
         arg_max(picks, modified_at) AS picks
  FROM quake_events GROUP BY event_id
), o AS (
  SELECT event_id, picks, coalesce(list_filter(origins, lambda a: a.origin_id = pid)[1], origins[1]) AS o FROM cur
), arr AS (
  SELECT event_id, o, picks, unnest(o.arrivals) AS a FROM o
  WHERE o.evaluation_mode <> 'automatic' AND len(o.arrivals) > 0
), res AS (
  SELECT event_id, o.x AS x, o.y AS y, o.z AS z, a.phase AS phase,
         list_filter(picks, lambda p: p.pick_id = a.pick_id)[1] AS p FROM arr
), newest AS (
  SELECT grids FROM velocity_models WHERE len(grids) > 0 ORDER BY valid_from DESC, model_id DESC LIMIT 1
), g AS (
  SELECT unnest(grids) AS g, generate_subscripts(grids, 1) AS pos FROM newest
), grid AS (
  SELECT g.sensor AS sensor, g.phase AS phase, arg_min(g, pos) AS g FROM g
  WHERE g.sensor IS NOT NULL AND g.phase IS NOT NULL AND g.x0 IS NOT NULL AND g.y0 IS NOT NULL AND g.z0 IS NOT NULL
    AND g.spacing IS NOT NULL AND g.nx IS NOT NULL AND g.ny IS NOT NULL AND g.nz IS NOT NULL AND g.times IS NOT NULL
  GROUP BY ALL
), f AS (
  SELECT row_number() OVER () AS id, event_id, res.p.sensor AS sensor, res.phase AS phase, epoch_us(res.p.time) AS us, g,
         (x - g.x0) / g.spacing AS fx, (y - g.y0) / g.spacing AS fy, (z - g.z0) / g.spacing AS fz
  FROM res JOIN grid ON grid.sensor = res.p.sensor AND grid.phase = res.phase
), box AS (
  SELECT *, least(floor(fx), g.nx - 2)::INT AS ix, least(floor(fy), g.ny - 2)::INT AS iy, least(floor(fz), g.nz - 2)::INT AS iz FROM f
  WHERE us IS NOT NULL AND fx BETWEEN 0 AND g.nx - 1 AND fy BETWEEN 0 AND g.ny - 1 AND fz BETWEEN 0 AND g.nz - 1
), tt AS (
  SELECT id, event_id, sensor, phase, us,
         sum((CASE dx WHEN 1 THEN fx - ix ELSE 1 - fx + ix END) * (CASE dy WHEN 1 THEN fy - iy ELSE 1 - fy + iy END)
           * (CASE dz WHEN 1 THEN fz - iz ELSE 1 - fz + iz END) * g.times[((ix + dx) * g.ny + iy + dy) * g.nz + iz + dz + 1]) AS tt
  FROM box, (VALUES (0), (1)) a(dx), (VALUES (0), (1)) b(dy), (VALUES (0), (1)) c(dz) GROUP BY ALL
), late AS (
  SELECT *, (us - min(us) OVER (PARTITION BY event_id)) / 1e6 - tt AS late, count(*) OVER (PARTITION BY event_id) AS n FROM tt
), r AS (
  SELECT sensor, phase, late - avg(late) OVER (PARTITION BY event_id) AS residual, n FROM late
)
SELECT sensor, phase, count(*) AS n_arrivals, median(residual) AS correction, stddev_pop(residual) AS spread
FROM r WHERE n > 1 GROUP BY sensor, phase
