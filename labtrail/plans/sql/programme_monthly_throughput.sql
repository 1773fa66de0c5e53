-- Distinct samples per programme and month of first in-window sequencing QC completion.
WITH m AS (
  SELECT subject_id, min(subject_uuid_bin) AS u,
    min(CASE WHEN rtrim(lower(event_type), ' ') = 'sequencing_complete' THEN occured_at END) AS q
  FROM flat_events
  WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
  GROUP BY subject_id
)
SELECT st.programme, CAST(date_trunc('month', m.q) AS DATE) AS month, count(DISTINCT s.id_sample_tmp) AS samples
FROM m JOIN samples s
  ON m.u = (CASE WHEN regexp_full_match(replace(s.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(s.uuid_sample_lims, '-', '')) END)
JOIN stock_resource sr ON sr.id_sample_tmp = s.id_sample_tmp
JOIN studies st ON st.id_study_tmp = sr.id_study_tmp
WHERE m.q IS NOT NULL
GROUP BY st.programme, CAST(date_trunc('month', m.q) AS DATE)
