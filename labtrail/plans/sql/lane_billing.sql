-- Billing by lane; run_params holds the per-run XML extraction (id_run, sbs_cycle_kit, custom_primer_used, kit_type, cycle_number).
WITH lab AS (
  SELECT s.*, l.reagent_kit_barcode, l.qc_outcome, l.v1_1_5, l.xp, l.workflow_type, l.sp, l.read1, l.read2,
    CASE WHEN lower(s.instrument_model) = 'novaseq' THEN rp.sbs_cycle_kit END AS sbs_cycle_kit, rp.custom_primer_used, rp.kit_type, rp.cycle_number
  FROM (SELECT b.*, count(*) OVER (PARTITION BY entity_id_lims) AS lane_rows,
    CAST(1.0 / count(*) OVER (PARTITION BY entity_id_lims) AS DECIMAL(11, 10)) AS share
  FROM (SELECT * FROM (SELECT pm.id_iseq_product, pm.id_run, pm.position, lm.instrument_model, lm.flowcell_barcode, lm.qc_seq, pm.id_iseq_flowcell_tmp,
    fc.entity_id_lims, fc.id_flowcell_lims, fc.cost_code, fc.pipeline_id_lims, fc.id_sample_tmp, fc.id_study_tmp, st.name AS study_name,
    st.id_study_lims, pm.q20_yield_kb_forward_read + pm.q20_yield_kb_reverse_read AS q20_yield, c.qc_complete_date
  FROM iseq_product_metrics pm
  JOIN (SELECT id_run, min(date) AS qc_complete_date FROM iseq_run_status
  WHERE lower(strip_accents(rtrim(description, ' '))) = 'qc complete' AND CAST(CAST(date AS DATE) AS TIMESTAMP) >= TIMESTAMP '2024-01-10 12:00:00'
  GROUP BY id_run) c ON c.id_run = pm.id_run
  JOIN iseq_runs r ON r.id_run = pm.id_run
  JOIN iseq_run_lane_metrics lm ON lm.id_run = pm.id_run AND lm.position = pm.position
  JOIN iseq_flowcell fc ON fc.id_iseq_flowcell_tmp = pm.id_iseq_flowcell_tmp
  JOIN studies st ON st.id_study_tmp = fc.id_study_tmp) WHERE study_name IS NOT NULL AND NOT (lower(strip_accents(rtrim(study_name, ' '))) IN ('heron phix', 'illumina controls', 'comp phix'))) b WHERE entity_id_lims IS NOT NULL) s LEFT JOIN (SELECT lm.id_run, lm.position, lm.instrument_model AS platform,
    CASE WHEN lower(lm.instrument_model) = 'miseq' THEN
      CASE WHEN strpos(lm.flowcell_barcode, '-') = 0 THEN lm.flowcell_barcode ELSE split_part(lm.flowcell_barcode, '-', 2) END END AS reagent_kit_barcode,
    CASE WHEN lm.qc_seq = 1 THEN 'passed' WHEN lm.qc_seq = 0 THEN 'failed' ELSE CAST(lm.qc_seq AS VARCHAR) END AS qc_outcome,
    CASE WHEN lower(r.rp__sbs_consumable_version) = '1' THEN 'v1' WHEN lower(r.rp__sbs_consumable_version) = '3' THEN 'v1.5'
         ELSE r.rp__sbs_consumable_version END AS v1_1_5,
    CASE WHEN lower(r.rp__workflow_type) = 'novaseqxp' THEN 'XP' WHEN lower(r.rp__workflow_type) = 'novaseqstandard' THEN 'No XP'
         ELSE r.rp__workflow_type END AS xp,
    r.rp__workflow_type AS workflow_type, r.rp__flow_cell_mode AS sp, r.rp__read1_number_of_cycles AS read1,
    r.rp__read2_number_of_cycles AS read2
  FROM iseq_run_lane_metrics lm LEFT JOIN iseq_runs r ON r.id_run = lm.id_run) l ON l.id_run = s.id_run AND l.position = s.position
  LEFT JOIN run_params rp ON rp.id_run = s.id_run
)
SELECT instrument_model AS platform, cost_code AS project_cost_code, id_study_lims AS study_id, position AS lane_position,
  id_flowcell_lims AS batch_id,
  arg_min_null(study_name, (qc_complete_date, id_run, id_iseq_product)) AS study_name,
  arg_min_null(reagent_kit_barcode, (qc_complete_date, id_run, id_iseq_product)) AS reagent_kit_barcode,
  arg_min_null(sbs_cycle_kit, (qc_complete_date, id_run, id_iseq_product)) AS sbs_cycle_kit,
  arg_min_null(custom_primer_used, (qc_complete_date, id_run, id_iseq_product)) AS custom_primer_used,
  arg_min_null(kit_type, (qc_complete_date, id_run, id_iseq_product)) AS kit_type,
  arg_min_null(cycle_number, (qc_complete_date, id_run, id_iseq_product)) AS cycle_number,
  qc_outcome,
  arg_min_null(v1_1_5, (qc_complete_date, id_run, id_iseq_product)) AS v1_1_5,
  arg_min_null(xp, (qc_complete_date, id_run, id_iseq_product)) AS xp,
  sp,
  arg_min_null(read1, (qc_complete_date, id_run, id_iseq_product)) AS read1,
  arg_min_null(read2, (qc_complete_date, id_run, id_iseq_product)) AS read2,
  CAST(sum(share) AS DOUBLE) AS total,
  arg_min_null(pipeline_id_lims, (qc_complete_date, id_run, id_iseq_product)) AS library,
  count(DISTINCT id_sample_tmp) AS num_samples, avg(q20_yield) AS q20yield,
  min(qc_complete_date) AS qc_complete_date
FROM lab
GROUP BY instrument_model, cost_code, id_study_lims, position, id_flowcell_lims, qc_outcome, workflow_type, sp
