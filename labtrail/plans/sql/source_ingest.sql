-- Rows read, published and quarantined per source table.
WITH k AS (
  SELECT 'studies' AS source, (SELECT count(*) FROM studies) AS rows_read,
    (SELECT count(*) FROM studies WHERE id_study_tmp IS NULL OR id_study_tmp IN
      (SELECT id_study_tmp FROM studies GROUP BY id_study_tmp HAVING count(*) > 1)) AS q
  UNION ALL SELECT 'samples', (SELECT count(*) FROM samples),
    (SELECT count(*) FROM samples WHERE id_sample_tmp IS NULL OR id_sample_tmp IN
      (SELECT id_sample_tmp FROM samples GROUP BY id_sample_tmp HAVING count(*) > 1))
  UNION ALL SELECT 'stock_resource', (SELECT count(*) FROM stock_resource),
    (SELECT count(*) FROM stock_resource WHERE id_stock_resource_tmp IS NULL OR id_stock_resource_tmp IN
      (SELECT id_stock_resource_tmp FROM stock_resource GROUP BY id_stock_resource_tmp HAVING count(*) > 1))
  UNION ALL SELECT 'qc_result', (SELECT count(*) FROM qc_result),
    (SELECT count(*) FROM qc_result WHERE id_qc_result_tmp IS NULL OR id_qc_result_tmp IN
      (SELECT id_qc_result_tmp FROM qc_result GROUP BY id_qc_result_tmp HAVING count(*) > 1))
  UNION ALL SELECT 'iseq_runs', (SELECT count(*) FROM iseq_runs),
    (SELECT count(*) FROM iseq_runs WHERE id_run IS NULL OR id_run IN
      (SELECT id_run FROM iseq_runs GROUP BY id_run HAVING count(*) > 1))
  UNION ALL SELECT 'iseq_run_lane_metrics', (SELECT count(*) FROM iseq_run_lane_metrics),
    (SELECT count(*) FROM iseq_run_lane_metrics WHERE id_run IS NULL OR position IS NULL OR (id_run, position) IN
      (SELECT (id_run, position) FROM iseq_run_lane_metrics GROUP BY id_run, position HAVING count(*) > 1))
  UNION ALL SELECT 'iseq_run_status', (SELECT count(*) FROM iseq_run_status),
    (SELECT count(*) FROM iseq_run_status WHERE id_run_status IS NULL OR id_run_status IN
      (SELECT id_run_status FROM iseq_run_status GROUP BY id_run_status HAVING count(*) > 1))
  UNION ALL SELECT 'iseq_flowcell', (SELECT count(*) FROM iseq_flowcell),
    (SELECT count(*) FROM iseq_flowcell WHERE id_iseq_flowcell_tmp IS NULL OR id_iseq_flowcell_tmp IN
      (SELECT id_iseq_flowcell_tmp FROM iseq_flowcell GROUP BY id_iseq_flowcell_tmp HAVING count(*) > 1))
  UNION ALL SELECT 'iseq_product_metrics', (SELECT count(*) FROM iseq_product_metrics),
    (SELECT count(*) FROM iseq_product_metrics WHERE id_iseq_product IS NULL OR id_iseq_product IN
      (SELECT id_iseq_product FROM iseq_product_metrics GROUP BY id_iseq_product HAVING count(*) > 1))
)
SELECT source, rows_read, rows_read - q AS rows_published, q AS rows_quarantined FROM k
UNION ALL SELECT 'flat_events', (SELECT count(*) FROM flat_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_events)), 0
UNION ALL SELECT 'event_metadata', (SELECT count(*) FROM event_metadata), (SELECT count(*) FROM (SELECT DISTINCT * FROM event_metadata)), 0
UNION ALL SELECT 'irods_locations', (SELECT count(*) FROM irods_locations), (SELECT count(*) FROM irods_locations), 0
