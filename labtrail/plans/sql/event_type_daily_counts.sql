-- Daily events, subjects and distinct rows per event type over the whole log.
SELECT event_type, CAST(occured_at AS DATE) AS day,
  count(DISTINCT wh_event_id) AS events, count(DISTINCT subject_id) AS subjects,
  count(DISTINCT CAST(wh_event_id AS VARCHAR) || '|' || role_type || '|' || CAST(subject_id AS VARCHAR)) AS "rows"
FROM flat_events GROUP BY event_type, CAST(occured_at AS DATE)
