-- QuakeML label of each catalog event type and the site label it maps back to.
WITH lookup(site_label, quakeml_label, position) AS (VALUES
    ('seismic event', 'earthquake', 0), ('blast', 'explosion', 1), ('underground blast', 'explosion', 2),
    ('other blast', 'explosion', 3), ('unknown', 'not reported', 4), ('noise', 'other event', 5),
    ('drilling noise', 'other event', 6), ('ore pass noise', 'other event', 7),
    ('electrical noise', 'other event', 8), ('crusher noise', 'other event', 9)
), back AS (
    SELECT quakeml_label, arg_max(site_label, position) AS site_back FROM lookup GROUP BY quakeml_label
)
SELECT t.event_type, l.quakeml_label, b.site_back
FROM (SELECT DISTINCT event_type FROM event_catalog) t
LEFT JOIN lookup l ON l.site_label = t.event_type
LEFT JOIN back b ON b.quakeml_label = l.quakeml_label
