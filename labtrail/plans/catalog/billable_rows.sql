-- Products of completed runs with lane, flowcell row and study; controls, unnamed studies and rows without a lane id removed.
SELECT pm.id_iseq_product, pm.id_run, pm.position, lm.instrument_model, fc.entity_id_lims, fc.id_flowcell_lims, fc.cost_code,
  fc.pipeline_id_lims, fc.id_sample_tmp, st.name AS study_name, st.id_study_lims, done.qc_complete_date,
  pm.q20_yield_kb_forward_read + pm.q20_yield_kb_reverse_read AS q20_yield
FROM ${iseq_product_metrics} pm
JOIN (
  SELECT id_run, min(date) AS qc_complete_date FROM ${iseq_run_status}
  WHERE collate(description, '${loose}') = '${qc_complete}' AND date >= ${first_day}
  GROUP BY id_run
) done ON done.id_run = pm.id_run
JOIN ${iseq_run_lane_metrics} lm ON lm.id_run = pm.id_run AND lm.position = pm.position
JOIN ${iseq_flowcell} fc ON fc.id_iseq_flowcell_tmp = pm.id_iseq_flowcell_tmp
JOIN ${studies} st ON st.id_study_tmp = fc.id_study_tmp
WHERE pm.id_run IN (SELECT id_run FROM ${iseq_runs})
  AND st.name IS NOT NULL AND collate(st.name, '${loose}') NOT IN (${controls}) AND fc.entity_id_lims IS NOT NULL
