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
  SELECT event_id, o, a.phase AS phase, list_filter(picks, lambda p: p.pick_id = a.pick_id)[1] AS p FROM arr
), d AS (
  SELECT event_id, phase, o.time AS time, epoch_us(p.time) AS us,
         sqrt((o.x - s.x) ** 2 + (o.y - s.y) ** 2 + (o.z - s.z) ** 2) AS d
  FROM res JOIN sensors s ON s.sensor = res.p.sensor WHERE phase IN ('P', 'S')
), m AS (
  SELECT d.*, (SELECT arg_max(v, (v.valid_from, v.model_id)) FROM velocity_models v
               WHERE v.valid_from <= d.time AND (v.valid_to IS NULL OR d.time < v.valid_to)) AS v
  FROM d WHERE us IS NOT NULL AND d IS NOT NULL
), c AS (
  SELECT event_id, phase, v, count(*) OVER e AS n, d - avg(d) OVER e AS dd,
         (us - min(us) OVER e) / 1e6 - avg((us - 1772409600000000) / 1e6) OVER e + min((us - 1772409600000000) / 1e6) OVER e AS dt
  FROM m WINDOW e AS (PARTITION BY event_id, phase)
), s AS (
  SELECT v.model_id AS model_id, phase, count(DISTINCT event_id) AS n_events, count(*) AS n_arrivals,
         CASE WHEN sum(dd * dt) > 0 THEN sum(dd * dd) / sum(dd * dt) END AS speed,
         any_value(CASE phase WHEN 'P' THEN v.vp ELSE v.vs END) AS model_speed
  FROM c WHERE n > 1 AND v IS NOT NULL GROUP BY ALL
)
SELECT *, speed / model_speed - 1 AS change FROM s
