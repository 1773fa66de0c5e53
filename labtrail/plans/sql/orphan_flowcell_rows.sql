-- Flowcell rows naming a missing sample, with their product count.
SELECT fc.id_iseq_flowcell_tmp, fc.id_sample_tmp, fc.id_study_tmp, fc.entity_id_lims, count(pm.id_iseq_product) AS products
FROM iseq_flowcell fc LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
WHERE NOT EXISTS (SELECT 1 FROM samples s WHERE s.id_sample_tmp = fc.id_sample_tmp)
GROUP BY fc.id_iseq_flowcell_tmp, fc.id_sample_tmp, fc.id_study_tmp, fc.entity_id_lims
