-- Products of completed runs that are neither charged nor controls, with the first link that is missing.
SELECT pm.id_iseq_product, pm.id_run, pm.position, c.qc_complete_date, fc.id_study_tmp, fc.cost_code,
  CASE WHEN r.id_run IS NULL THEN 'no run' WHEN lm.id_run IS NULL THEN 'no lane' WHEN fc.id_iseq_flowcell_tmp IS NULL THEN 'no flowcell row'
    WHEN st.id_study_tmp IS NULL THEN 'no study' WHEN st.name IS NULL THEN 'unnamed study' ELSE 'no lane id' END AS reason
FROM iseq_product_metrics pm
JOIN (SELECT id_run, min(date) AS qc_complete_date FROM iseq_run_status
  WHERE lower(strip_accents(rtrim(description, ' '))) = 'qc complete' AND CAST(CAST(date AS DATE) AS TIMESTAMP) >= TIMESTAMP '2024-01-10 12:00:00'
  GROUP BY id_run) c ON c.id_run = pm.id_run
LEFT JOIN iseq_runs r ON r.id_run = pm.id_run
LEFT JOIN iseq_run_lane_metrics lm ON lm.id_run = pm.id_run AND lm.position = pm.position
LEFT JOIN iseq_flowcell fc ON fc.id_iseq_flowcell_tmp = pm.id_iseq_flowcell_tmp
LEFT JOIN studies st ON st.id_study_tmp = fc.id_study_tmp
WHERE coalesce(lower(strip_accents(rtrim(st.name, ' '))), '') NOT IN ('heron phix', 'illumina controls', 'comp phix')
  AND (r.id_run IS NULL OR lm.id_run IS NULL OR st.name IS NULL OR fc.entity_id_lims IS NULL)
