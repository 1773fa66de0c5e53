-- In-window orders with more than one project or library type.
WITH o AS (
  SELECT DISTINCT wh_event_id FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(event_type), ' ') = 'order_made'
), p AS (
  SELECT wh_event_id, count(DISTINCT subject_id) AS projects, min(subject_id) AS kept_project_subject_id
  FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(event_type), ' ') = 'order_made' AND rtrim(lower(role_type), ' ') = 'project'
  GROUP BY wh_event_id
), lt AS (
  SELECT event_id, count(DISTINCT value) AS library_types, min(value) AS kept_library_type FROM event_metadata
  WHERE lower(key) = 'library_type' AND value IS NOT NULL GROUP BY event_id
)
SELECT o.wh_event_id, coalesce(p.projects, 0) AS projects, coalesce(lt.library_types, 0) AS library_types,
  p.kept_project_subject_id, lt.kept_library_type
FROM o LEFT JOIN p ON p.wh_event_id = o.wh_event_id LEFT JOIN lt ON lt.event_id = o.wh_event_id
WHERE coalesce(p.projects, 0) > 1 OR coalesce(lt.library_types, 0) > 1
