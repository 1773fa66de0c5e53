-- Per study id: totals of both billing views and their difference.
WITH a AS (
  SELECT id_study_lims AS study_id, CAST(sum(share) AS DOUBLE) AS t FROM (SELECT b.*, count(*) OVER (PARTITION BY entity_id_lims) AS lane_rows,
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
  JOIN studies st ON st.id_study_tmp = fc.id_study_tmp) WHERE study_name IS NOT NULL AND NOT (lower(strip_accents(rtrim(study_name, ' '))) IN ('heron phix', 'illumina controls', 'comp phix'))) b WHERE entity_id_lims IS NOT NULL) s
  LEFT JOIN (SELECT lm.id_run, lm.position, lm.instrument_model AS platform,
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
  GROUP BY instrument_model, cost_code, id_study_lims, s.position, id_flowcell_lims, l.qc_outcome, l.workflow_type, l.sp
), b AS (
  SELECT id_study_lims AS study_id, CAST(sum(share) AS DOUBLE) AS t FROM (SELECT f.*, count(*) OVER (PARTITION BY entity_id_lims) AS lane_rows,
    CAST(1.0 / count(*) OVER (PARTITION BY entity_id_lims) AS DECIMAL(11, 10)) AS share
  FROM (SELECT b.* EXCLUDE (id_sample_tmp), s.id_sample_tmp, sr.labware_human_barcode AS stock_plate_barcode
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
  JOIN studies st ON st.id_study_tmp = fc.id_study_tmp) WHERE study_name IS NOT NULL AND NOT (lower(strip_accents(rtrim(study_name, ' '))) IN ('heron phix', 'illumina controls', 'comp phix'))) b LEFT JOIN samples s ON s.id_sample_tmp = b.id_sample_tmp
  LEFT JOIN stock_resource sr ON sr.id_sample_tmp = s.id_sample_tmp) f WHERE entity_id_lims IS NOT NULL) s
  LEFT JOIN (SELECT lm.id_run, lm.position, lm.instrument_model AS platform,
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
  GROUP BY id_study_lims, cost_code, instrument_model, l.qc_outcome, l.xp, l.sp, id_flowcell_lims, pipeline_id_lims, s.position, stock_plate_barcode
), u AS (
  SELECT study_id, t AS ta, 0.0 AS tb FROM a UNION ALL SELECT study_id, 0.0, t FROM b
)
SELECT study_id, sum(ta) AS total_by_lane, sum(tb) AS total_by_plate, sum(tb) - sum(ta) AS difference FROM u GROUP BY study_id
