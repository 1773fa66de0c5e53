-- Sample subjects by furthest stage reached, with the oldest time of that stage.
WITH m AS (SELECT subject_id, min(CASE WHEN et = 'sample_manifest.updated' THEN occured_at END) AS a, min(CASE WHEN et = 'labware.received' THEN occured_at END) AS b, min(CASE WHEN et = 'order_made' THEN occured_at END) AS c, min(CASE WHEN et = 'library_start' THEN occured_at END) AS d, min(CASE WHEN et = 'library_complete' THEN occured_at END) AS e, min(CASE WHEN et = 'sequencing_start' THEN occured_at END) AS f, min(CASE WHEN et = 'sequencing_complete' THEN occured_at END) AS g FROM (SELECT subject_id, rtrim(lower(event_type), ' ') AS et, occured_at FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')) GROUP BY subject_id),
f AS (
  SELECT CASE WHEN g IS NOT NULL THEN 'sequencing_qc_complete' WHEN f IS NOT NULL THEN 'sequencing_run_start'
              WHEN e IS NOT NULL THEN 'library_complete' WHEN d IS NOT NULL THEN 'library_start'
              WHEN c IS NOT NULL THEN 'order_made' WHEN b IS NOT NULL THEN 'labware_received'
              WHEN a IS NOT NULL THEN 'manifest_uploaded' END AS stage,
         coalesce(g, f, e, d, c, b, a) AS t
  FROM m
)
SELECT stage, count(*) AS subjects, min(t) AS oldest FROM f WHERE stage IS NOT NULL GROUP BY stage
