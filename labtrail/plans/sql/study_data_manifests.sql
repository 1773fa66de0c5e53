-- Every recorded data file once, with its sequenced study, sample, run, lane and tag.
SELECT DISTINCT st.id_study_tmp, st.id_study_lims AS study_id, fc.id_sample_tmp, s.lab_sample_id, s.supplier_name, pm.id_iseq_product,
  pm.id_run, pm.position, pm.tag_index, pm.qc, l.irods_root_collection || '/' || l.irods_data_relative_path AS data_path
FROM irods_locations l JOIN iseq_product_metrics pm ON pm.id_iseq_product = l.id_product
JOIN iseq_flowcell fc ON fc.id_iseq_flowcell_tmp = pm.id_iseq_flowcell_tmp JOIN studies st ON st.id_study_tmp = fc.id_study_tmp
LEFT JOIN samples s ON s.id_sample_tmp = fc.id_sample_tmp
