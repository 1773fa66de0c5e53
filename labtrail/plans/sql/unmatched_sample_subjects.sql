-- Active sample subjects whose UUID matches no warehouse sample.
WITH r AS (
  SELECT * FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
)
SELECT subject_id, min(subject_friendly_name) AS subject_friendly_name, count(DISTINCT wh_event_id) AS events,
  max(occured_at) AS last_seen
FROM r
WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE r.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(uuid_sample_lims, '-', '')) END))
GROUP BY subject_id
