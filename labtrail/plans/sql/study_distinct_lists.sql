-- Sorted distinct flowcell attributes per sequenced study.
WITH p AS (
  SELECT fc.id_study_tmp, lm.instrument_model, r.rp__read1_number_of_cycles AS c
  FROM iseq_flowcell fc JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  LEFT JOIN iseq_run_lane_metrics lm ON lm.id_run = pm.id_run AND lm.position = pm.position
  LEFT JOIN iseq_runs r ON r.id_run = pm.id_run
), pl AS (
  SELECT id_study_tmp, CASE WHEN len(list_distinct(list(instrument_model))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(instrument_model))), '; ') END AS platforms, CASE WHEN len(list_distinct(list(c))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(c))), ';') END AS read1_cycles FROM p GROUP BY id_study_tmp
), own AS (
  SELECT id_study_tmp, CASE WHEN len(list_distinct(list(cost_code))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(cost_code))), '; ') END AS cost_codes, CASE WHEN len(list_distinct(list(pipeline_id_lims))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(pipeline_id_lims))), '; ') END AS library_types, CASE WHEN len(list_distinct(list(bait_name))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(bait_name))), '; ') END AS bait_names
  FROM iseq_flowcell GROUP BY id_study_tmp
)
SELECT own.id_study_tmp, own.cost_codes, own.library_types, own.bait_names, pl.platforms, pl.read1_cycles
FROM own LEFT JOIN pl ON pl.id_study_tmp = own.id_study_tmp
