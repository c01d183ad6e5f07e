-- Energy, potency, static stress drop (MPa) and apparent stress (Pa) per catalog event.
WITH p AS (
    SELECT event_id, energy_p + energy_s AS energy, seismic_moment / (2700.0 * 3400.0 * 3400.0) AS potency,
           CASE WHEN corner_frequency <> 0 THEN 2.34 * 3400.0 / (2 * pi() * corner_frequency) END AS radius,
           seismic_moment
    FROM event_catalog
)
SELECT event_id, energy, potency,
       CASE WHEN radius <> 0 THEN 7.0 * seismic_moment / (16.0 * radius * radius * radius) / 1e6 END AS static_stress_drop,
       CASE WHEN potency <> 0 THEN 2.0 * energy / potency END AS apparent_stress
FROM p
