-- Sample subjects with an in-window lab-stage event, UUID as hyphenated text.
WITH s AS (
  SELECT DISTINCT subject_id, lower(hex(subject_uuid_bin)) AS h
  FROM flat_events
  WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
)
SELECT subject_id,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS uuid
FROM s
