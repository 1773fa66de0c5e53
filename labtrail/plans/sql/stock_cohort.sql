-- Stock rows with their sample and submitted study.
SELECT sr.id_stock_resource_tmp, s.id_sample_tmp, s.id_lims, s.id_sample_lims, s.uuid_sample_lims, sr.labware_human_barcode,
  st.id_study_tmp, st.name AS study_name, st.id_study_lims, st.programme, st.faculty_sponsor, st.data_access_group
FROM stock_resource sr JOIN samples s ON s.id_sample_tmp = sr.id_sample_tmp JOIN studies st ON st.id_study_tmp = sr.id_study_tmp
