-- Current upstream events passing the noise gate (score >= 0.1 or unscored).
SELECT event_id, signal_score
FROM (SELECT * FROM quake_events
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) = 1)
WHERE signal_score IS NULL OR signal_score >= 0.1
