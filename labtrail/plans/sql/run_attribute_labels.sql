-- Billing labels per lane.
SELECT * EXCLUDE (workflow_type) FROM (SELECT lm.id_run, lm.position, lm.instrument_model AS platform,
    CASE WHEN lower(lm.instrument_model) = 'miseq' THEN
      CASE WHEN strpos(lm.flowcell_barcode, '-') = 0 THEN lm.flowcell_barcode ELSE split_part(lm.flowcell_barcode, '-', 2) END END AS reagent_kit_barcode,
    CASE WHEN lm.qc_seq = 1 THEN 'passed' WHEN lm.qc_seq = 0 THEN 'failed' ELSE CAST(lm.qc_seq AS VARCHAR) END AS qc_outcome,
    CASE WHEN lower(r.rp__sbs_consumable_version) = '1' THEN 'v1' WHEN lower(r.rp__sbs_consumable_version) = '3' THEN 'v1.5'
         ELSE r.rp__sbs_consumable_version END AS v1_1_5,
    CASE WHEN lower(r.rp__workflow_type) = 'novaseqxp' THEN 'XP' WHEN lower(r.rp__workflow_type) = 'novaseqstandard' THEN 'No XP'
         ELSE r.rp__workflow_type END AS xp,
    r.rp__workflow_type AS workflow_type, r.rp__flow_cell_mode AS sp, r.rp__read1_number_of_cycles AS read1,
    r.rp__read2_number_of_cycles AS read2
  FROM iseq_run_lane_metrics lm LEFT JOIN iseq_runs r ON r.id_run = lm.id_run)
