-- Billing by lane.  A loosely grouped column comes from the row that sorts first by completion, run and product.
SELECT platform, project_cost_code, study_id, lane_position, batch_id, first.study_name, first.reagent_kit_barcode,
  first.sbs_cycle_kit, first.custom_primer_used, first.kit_type, first.cycle_number, qc_outcome, first.v1_1_5, first.xp, sp,
  first.read1, first.read2, total, first.library, num_samples, q20yield, first.qc_complete_date
FROM (
  SELECT b.instrument_model AS platform, b.cost_code AS project_cost_code, b.id_study_lims AS study_id,
    b.position AS lane_position, b.id_flowcell_lims AS batch_id, l.qc_outcome, l.workflow_type, l.sp,
    min_by(
      struct(b.study_name, l.reagent_kit_barcode,
        CASE WHEN lower(b.instrument_model) IN (${cycle_kit_models}) THEN l.sbs_cycle_kit END AS sbs_cycle_kit,
        coalesce(l.custom_primer_used, 'No') AS custom_primer_used, l.kit_type, l.cycle_number, l.v1_1_5, l.xp, l.read1, l.read2,
        b.pipeline_id_lims AS library, b.qc_complete_date),
      struct(b.qc_complete_date, b.id_run, b.id_iseq_product)) AS first,
    double(sum(b.share)) AS total, count(DISTINCT b.id_sample_tmp) AS num_samples, avg(b.q20_yield) AS q20yield
  FROM (
    SELECT *, CAST(CAST(1 AS DECIMAL(1, 0)) / CAST(count(*) OVER (PARTITION BY entity_id_lims) AS DECIMAL(20, 0)) AS DECIMAL(11, 10)) AS share
    FROM (${billable_rows})
  ) b
  LEFT JOIN (${run_labels}) l ON l.id_run = b.id_run AND l.position = b.position
  GROUP BY ALL
)
