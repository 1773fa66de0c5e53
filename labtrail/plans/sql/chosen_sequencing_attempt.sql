-- The lowest lineage row per sample and its number of flowcell rows.
WITH l AS (
  SELECT s.id_sample_tmp, l.* EXCLUDE (id_sample_tmp) FROM samples s LEFT JOIN (SELECT fc.id_sample_tmp, fc.id_iseq_flowcell_tmp, pm.id_iseq_product, pm.id_run, lm.instrument_model, fc.pipeline_id_lims, fc.bait_name, fc.cost_code, st.name AS sequenced_study_name
  FROM iseq_flowcell fc
  LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  LEFT JOIN (SELECT DISTINCT id_run, instrument_model FROM iseq_run_lane_metrics) lm ON lm.id_run = pm.id_run
  LEFT JOIN studies st ON st.id_study_tmp = fc.id_study_tmp) l ON l.id_sample_tmp = s.id_sample_tmp
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id_sample_tmp ORDER BY id_iseq_flowcell_tmp NULLS LAST, id_run NULLS LAST,
    id_iseq_product NULLS LAST, instrument_model NULLS LAST) AS rn,
    count(DISTINCT id_iseq_flowcell_tmp) OVER (PARTITION BY id_sample_tmp) AS attempts
  FROM l
)
SELECT id_sample_tmp, id_iseq_flowcell_tmp, id_iseq_product, id_run, instrument_model, pipeline_id_lims, bait_name, cost_code,
  sequenced_study_name, attempts
FROM r WHERE rn = 1
