-- Samples with two or more flowcell rows: rows, runs and lane ids.
SELECT fc.id_sample_tmp, count(DISTINCT fc.id_iseq_flowcell_tmp) AS flowcell_rows, count(DISTINCT pm.id_run) AS runs,
  count(DISTINCT fc.entity_id_lims) AS lane_ids
FROM iseq_flowcell fc LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
GROUP BY fc.id_sample_tmp HAVING count(DISTINCT fc.id_iseq_flowcell_tmp) > 1
