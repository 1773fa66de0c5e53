-- Every sequencing attempt of every sample; unsequenced samples keep one NULL attempt.
SELECT DISTINCT s.id_sample_tmp, l.id_iseq_flowcell_tmp, l.id_iseq_product, l.id_run, l.instrument_model, l.pipeline_id_lims,
  l.bait_name, l.cost_code, l.sequenced_study_name
FROM samples s LEFT JOIN (SELECT fc.id_sample_tmp, fc.id_iseq_flowcell_tmp, pm.id_iseq_product, pm.id_run, lm.instrument_model, fc.pipeline_id_lims, fc.bait_name, fc.cost_code, st.name AS sequenced_study_name
  FROM iseq_flowcell fc
  LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  LEFT JOIN (SELECT DISTINCT id_run, instrument_model FROM iseq_run_lane_metrics) lm ON lm.id_run = pm.id_run
  LEFT JOIN studies st ON st.id_study_tmp = fc.id_study_tmp) l ON l.id_sample_tmp = s.id_sample_tmp
