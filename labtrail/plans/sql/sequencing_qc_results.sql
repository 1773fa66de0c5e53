-- In-window sequencing completions per sample subject with each distinct result.
WITH pairs AS (
  SELECT DISTINCT wh_event_id, subject_id, occured_at FROM flat_events
  WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') = 'sequencing_complete'
)
SELECT DISTINCT p.wh_event_id, p.subject_id, p.occured_at, lower(trim(m.value)) AS result
FROM pairs p LEFT JOIN event_metadata m ON m.event_id = p.wh_event_id AND lower(m.key) = 'result' AND m.value IS NOT NULL
