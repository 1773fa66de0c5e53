-- Billing by library and stock plate: each billable row counts once for every stock row of its sample.
SELECT b.instrument_model AS platform, b.cost_code AS project_cost_code, b.id_study_lims AS study_id, b.position AS lane_position,
  b.id_flowcell_lims AS batch_id, array_join(array_sort(collect_set(b.study_name)), ';') AS study_name, b.stock_plate_barcode,
  IF(count(l.reagent_kit_barcode) > 0, array_join(array_sort(collect_set(l.reagent_kit_barcode)), ';'), NULL) AS reagent_kit_barcode,
  IF(count(l.sbs_cycle_kit) > 0, array_join(array_sort(collect_set(l.sbs_cycle_kit)), ';'), NULL) AS sbs_cycle_kit,
  IF(count(l.custom_primer_used) > 0, array_join(array_sort(collect_set(l.custom_primer_used)), ';'), NULL) AS custom_primer_used,
  IF(count(l.kit_type) > 0, array_join(array_sort(collect_set(l.kit_type)), ';'), NULL) AS kit_type,
  IF(count(l.cycle_number) > 0, array_join(array_sort(collect_set(l.cycle_number)), ';'), NULL) AS cycle_number,
  min(b.qc_complete_date) AS qc_complete_date, l.qc_outcome,
  IF(count(l.v1_1_5) > 0, array_join(array_sort(collect_set(l.v1_1_5)), ';'), NULL) AS v1_1_5, l.xp, l.sp,
  IF(count(l.read1) > 0, array_join(transform(array_sort(collect_set(l.read1)), x -> string(x)), ';'), NULL) AS read1,
  IF(count(l.read2) > 0, array_join(transform(array_sort(collect_set(l.read2)), x -> string(x)), ';'), NULL) AS read2,
  double(sum(b.share)) AS total, b.pipeline_id_lims AS library, count(DISTINCT b.id_sample_tmp) AS num_samples, avg(b.q20_yield) AS q20yield
FROM (
  SELECT r.* EXCEPT (id_sample_tmp), s.id_sample_tmp, sr.labware_human_barcode AS stock_plate_barcode,
    CAST(CAST(1 AS DECIMAL(1, 0)) / CAST(count(*) OVER (PARTITION BY r.entity_id_lims) AS DECIMAL(20, 0)) AS DECIMAL(11, 10)) AS share
  FROM (${billable_rows}) r
  LEFT JOIN ${samples} s ON s.id_sample_tmp = r.id_sample_tmp
  LEFT JOIN ${stock_resource} sr ON sr.id_sample_tmp = s.id_sample_tmp
) b
LEFT JOIN (${run_labels}) l ON l.id_run = b.id_run AND l.position = b.position
GROUP BY b.id_study_lims, b.cost_code, b.instrument_model, l.qc_outcome, l.xp, l.sp, b.id_flowcell_lims, b.pipeline_id_lims, b.position, b.stock_plate_barcode
ORDER BY study_name NULLS FIRST, study_id NULLS FIRST, project_cost_code NULLS FIRST, platform NULLS FIRST, qc_outcome NULLS FIRST,
  xp NULLS FIRST, sp NULLS FIRST, batch_id NULLS FIRST, library NULLS FIRST, lane_position NULLS FIRST, stock_plate_barcode NULLS FIRST
