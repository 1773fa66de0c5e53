-- Each in-window order and sample on it, with its lowest project and lowest library type.
WITH o AS (
  SELECT * FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(event_type), ' ') = 'order_made'
), p AS (
  SELECT wh_event_id, arg_min_null(subject_friendly_name, subject_id) AS project_name, min(subject_id) AS project_subject_id
  FROM o WHERE rtrim(lower(role_type), ' ') = 'project' GROUP BY wh_event_id
), lt AS (
  SELECT event_id, min(value) AS library_type FROM event_metadata
  WHERE lower(key) = 'library_type' AND value IS NOT NULL GROUP BY event_id
), s AS (
  SELECT DISTINCT wh_event_id, subject_id, occured_at FROM o WHERE rtrim(lower(role_type), ' ') = 'sample'
)
SELECT s.wh_event_id, s.subject_id AS sample_subject_id, s.occured_at, p.project_subject_id, p.project_name, lt.library_type
FROM s LEFT JOIN p ON p.wh_event_id = s.wh_event_id LEFT JOIN lt ON lt.event_id = s.wh_event_id
