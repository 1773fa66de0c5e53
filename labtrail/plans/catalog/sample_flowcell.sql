-- One row per sample of a recently active study: its first stock row there, one sequencing attempt, its recent dilutions.
WITH active AS (
  SELECT *, unhex(replace(uuid_study_lims, '-', '')) AS uuid FROM ${studies}
  WHERE replace(uuid_study_lims, '-', '') RLIKE '^[0-9a-fA-F]{32}$$' AND unhex(replace(uuid_study_lims, '-', '')) IN (
    SELECT subject_uuid_bin FROM ${flat_events}
    WHERE occured_at >= ${first_time} AND rtrim(lower(role_type)) = 'study' AND rtrim(lower(event_type)) = '${manifest_updated}')
), stocked AS (
  SELECT sr.id_sample_tmp, min(struct(sr.id_stock_resource_tmp, sr.id_study_tmp, sr.labware_human_barcode)) AS stock
  FROM ${stock_resource} sr LEFT SEMI JOIN active a ON a.id_study_tmp = sr.id_study_tmp
  GROUP BY sr.id_sample_tmp
), dilutions AS (
  SELECT id_sample_tmp, min(recorded_at) FILTER (WHERE recorded_at >= ${first_time}) AS qc_early,
    max(recorded_at) FILTER (WHERE recorded_at >= ${first_time}) AS qc_late
  FROM ${qc_result} WHERE collate(assay, '${loose}') = '${dilution_assay}'
  GROUP BY id_sample_tmp
), attempts AS (
  SELECT fc.id_sample_tmp, min_by(
      struct(fc.id_iseq_flowcell_tmp, pm.id_iseq_product, pm.id_run, lm.instrument_model, fc.pipeline_id_lims, fc.bait_name, fc.cost_code),
      struct(fc.id_iseq_flowcell_tmp, pm.id_run IS NULL, pm.id_run, pm.id_iseq_product, lm.instrument_model IS NULL, lm.instrument_model)) AS attempt
  FROM ${iseq_flowcell} fc
  LEFT JOIN ${iseq_product_metrics} pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  LEFT JOIN (SELECT DISTINCT id_run, instrument_model FROM ${iseq_run_lane_metrics}) lm ON lm.id_run = pm.id_run
  GROUP BY fc.id_sample_tmp
)
SELECT attempt.id_iseq_flowcell_tmp, attempt.id_iseq_product, attempt.id_run, st.id_study_tmp, st.name AS study_name, st.programme,
  st.faculty_sponsor, st.id_study_lims, st.data_access_group,
  CASE WHEN replace(s.uuid_sample_lims, '-', '') RLIKE '^[0-9a-fA-F]{32}$$' THEN unhex(replace(s.uuid_sample_lims, '-', '')) END AS sample_uuid,
  attempt.pipeline_id_lims, attempt.bait_name, attempt.cost_code AS sequencing_cost_code, attempt.instrument_model,
  stock.id_stock_resource_tmp, stock.labware_human_barcode, d.qc_early, d.qc_late
FROM stocked
JOIN ${samples} s ON s.id_sample_tmp = stocked.id_sample_tmp
JOIN active st ON st.id_study_tmp = stock.id_study_tmp
LEFT JOIN dilutions d ON d.id_sample_tmp = stocked.id_sample_tmp
LEFT JOIN attempts a ON a.id_sample_tmp = stocked.id_sample_tmp
WHERE d.id_sample_tmp IS NULL OR d.qc_early IS NOT NULL
