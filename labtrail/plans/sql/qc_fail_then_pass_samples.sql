-- Sample subjects with both a failed and a passed in-window sequencing result.
WITH r AS (
  SELECT DISTINCT p.wh_event_id, p.subject_id, p.occured_at, lower(trim(m.value)) AS result
  FROM flat_events p LEFT JOIN event_metadata m ON m.event_id = p.wh_event_id AND lower(m.key) = 'result'
  WHERE p.occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(p.role_type), ' ') = 'sample' AND rtrim(lower(p.event_type), ' ') = 'sequencing_complete'
)
SELECT subject_id,
  count(DISTINCT CASE WHEN result = 'failed' THEN wh_event_id END) AS failed_events,
  count(DISTINCT CASE WHEN result = 'passed' THEN wh_event_id END) AS passed_events,
  min(CASE WHEN result = 'failed' THEN occured_at END) AS first_failed,
  max(CASE WHEN result = 'passed' THEN occured_at END) AS last_passed
FROM r GROUP BY subject_id
HAVING count(DISTINCT CASE WHEN result = 'failed' THEN wh_event_id END) > 0
   AND count(DISTINCT CASE WHEN result = 'passed' THEN wh_event_id END) > 0
