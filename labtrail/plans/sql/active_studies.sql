-- Studies named on an in-window manifest upload.
SELECT DISTINCT st.id_study_tmp, st.uuid_study_lims, st.id_study_lims, st.name
FROM studies st JOIN flat_events e
  ON e.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(st.uuid_study_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(st.uuid_study_lims, '-', '')) END)
WHERE e.occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(e.role_type), ' ') = 'study' AND rtrim(lower(e.event_type), ' ') = 'sample_manifest.updated'
