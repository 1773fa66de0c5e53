-- Per submitted study and stage: distinct linked samples with first and last time.
WITH ev AS (SELECT wh_event_id, rtrim(lower(event_type), ' ') AS et, occured_at, subject_uuid_bin FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete'))
SELECT sr.id_study_tmp, ev.et AS stage, count(DISTINCT s.id_sample_tmp) AS samples, min(ev.occured_at) AS first_time,
  max(ev.occured_at) AS last_time
FROM ev JOIN samples s ON ev.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(s.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(s.uuid_sample_lims, '-', '')) END)
JOIN stock_resource sr ON sr.id_sample_tmp = s.id_sample_tmp
JOIN studies st ON st.id_study_tmp = sr.id_study_tmp
GROUP BY sr.id_study_tmp, ev.et
