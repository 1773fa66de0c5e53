-- Warehouse samples whose UUID equals an active sample subject's.
WITH subj AS (
  SELECT DISTINCT subject_id, subject_uuid_bin FROM flat_events
  WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
)
SELECT DISTINCT subj.subject_id, s.id_sample_tmp
FROM subj JOIN samples s ON subj.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(uuid_sample_lims, '-', '')) END)
