-- Products of completed runs with lane, flowcell row and study, without controls or unnamed studies.
SELECT * FROM (SELECT pm.id_iseq_product, pm.id_run, pm.position, lm.instrument_model, lm.flowcell_barcode, lm.qc_seq, pm.id_iseq_flowcell_tmp,
    fc.entity_id_lims, fc.id_flowcell_lims, fc.cost_code, fc.pipeline_id_lims, fc.id_sample_tmp, fc.id_study_tmp, st.name AS study_name,
    st.id_study_lims, pm.q20_yield_kb_forward_read + pm.q20_yield_kb_reverse_read AS q20_yield, c.qc_complete_date
  FROM iseq_product_metrics pm
  JOIN (SELECT id_run, min(date) AS qc_complete_date FROM iseq_run_status
  WHERE lower(strip_accents(rtrim(description, ' '))) = 'qc complete' AND CAST(CAST(date AS DATE) AS TIMESTAMP) >= TIMESTAMP '2024-01-10 12:00:00'
  GROUP BY id_run) c ON c.id_run = pm.id_run
  JOIN iseq_runs r ON r.id_run = pm.id_run
  JOIN iseq_run_lane_metrics lm ON lm.id_run = pm.id_run AND lm.position = pm.position
  JOIN iseq_flowcell fc ON fc.id_iseq_flowcell_tmp = pm.id_iseq_flowcell_tmp
  JOIN studies st ON st.id_study_tmp = fc.id_study_tmp) WHERE study_name IS NOT NULL AND NOT (lower(strip_accents(rtrim(study_name, ' '))) IN ('heron phix', 'illumina controls', 'comp phix'))
