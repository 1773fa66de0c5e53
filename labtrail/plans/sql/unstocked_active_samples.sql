-- Active samples without a stock row of a known study.
WITH act AS (
  SELECT DISTINCT s.id_sample_tmp, s.id_lims, s.id_sample_lims
  FROM (SELECT wh_event_id, rtrim(lower(event_type), ' ') AS et, occured_at, subject_uuid_bin FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')) ev JOIN samples s ON ev.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(s.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(s.uuid_sample_lims, '-', '')) END)
)
SELECT a.id_sample_tmp, a.id_lims, a.id_sample_lims,
  CASE WHEN EXISTS (SELECT 1 FROM stock_resource sr WHERE sr.id_sample_tmp = a.id_sample_tmp) THEN 'no_study' ELSE 'no_stock' END AS reason
FROM act a
WHERE NOT EXISTS (SELECT 1 FROM stock_resource sr JOIN studies st ON st.id_study_tmp = sr.id_study_tmp WHERE sr.id_sample_tmp = a.id_sample_tmp)
