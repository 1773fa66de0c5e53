-- Samples sequenced by the event log alone, or by the run records alone.
WITH by_event AS (
  SELECT s.id_sample_tmp, min(e.occured_at) AS event_time FROM samples s
  JOIN flat_events e ON lower(hex(e.subject_uuid_bin)) = lower(replace(s.uuid_sample_lims, '-', ''))
  WHERE rtrim(lower(e.role_type), ' ') = 'sample' AND rtrim(lower(e.event_type), ' ') = 'sequencing_complete' GROUP BY s.id_sample_tmp
), by_run AS (
  SELECT fc.id_sample_tmp, min(rs.date) AS run_time FROM iseq_flowcell fc
  JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  JOIN iseq_run_status rs ON rs.id_run = pm.id_run AND rtrim(lower(rs.description), ' ') = 'qc complete'
  LEFT JOIN studies st ON st.id_study_tmp = fc.id_study_tmp
  WHERE coalesce(lower(strip_accents(rtrim(st.name, ' '))), '') NOT IN ('heron phix', 'illumina controls', 'comp phix') GROUP BY fc.id_sample_tmp
)
SELECT id_sample_tmp, CASE WHEN run_time IS NULL THEN 'no run' ELSE 'no event' END AS conflict, event_time, run_time
FROM samples LEFT JOIN by_event USING (id_sample_tmp) LEFT JOIN by_run USING (id_sample_tmp)
WHERE (event_time IS NULL) <> (run_time IS NULL)
