-- First in-window time per sample subject and lab stage.
WITH s AS (
  SELECT subject_id, subject_uuid_bin, rtrim(lower(event_type), ' ') AS et, occured_at
  FROM flat_events
  WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
)
SELECT subject_id, min(subject_uuid_bin) AS subject_uuid_bin,
  min(CASE WHEN et = 'sample_manifest.updated' THEN occured_at END) AS manifest_uploaded,
  min(CASE WHEN et = 'labware.received' THEN occured_at END) AS labware_received,
  min(CASE WHEN et = 'order_made' THEN occured_at END) AS order_made,
  min(CASE WHEN et = 'library_start' THEN occured_at END) AS library_start,
  min(CASE WHEN et = 'library_complete' THEN occured_at END) AS library_complete,
  min(CASE WHEN et = 'sequencing_start' THEN occured_at END) AS sequencing_run_start,
  min(CASE WHEN et = 'sequencing_complete' THEN occured_at END) AS sequencing_qc_complete
FROM s GROUP BY subject_id
