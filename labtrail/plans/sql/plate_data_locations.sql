-- Sorted distinct storage roots per plate over all products of each sample's chosen flowcell row.
WITH active AS (
  SELECT DISTINCT st.id_study_tmp FROM studies st JOIN flat_events e ON e.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(st.uuid_study_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(st.uuid_study_lims, '-', '')) END)
  WHERE e.occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(e.role_type), ' ') = 'study' AND rtrim(lower(e.event_type), ' ') = 'sample_manifest.updated'
), cand AS (
  SELECT sr.id_stock_resource_tmp, sr.id_sample_tmp, sr.id_study_tmp, sr.labware_human_barcode, s.uuid_sample_lims
  FROM stock_resource sr JOIN active a ON a.id_study_tmp = sr.id_study_tmp JOIN samples s ON s.id_sample_tmp = sr.id_sample_tmp
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_sample_tmp ORDER BY id_stock_resource_tmp) AS rn FROM cand) WHERE rn = 1
), dil AS (
  SELECT id_sample_tmp, count(*) AS n, count(CASE WHEN recorded_at >= TIMESTAMP '2024-01-10 12:00:00' THEN 1 END) AS r,
    min(CASE WHEN recorded_at >= TIMESTAMP '2024-01-10 12:00:00' THEN recorded_at END) AS qc_early, max(CASE WHEN recorded_at >= TIMESTAMP '2024-01-10 12:00:00' THEN recorded_at END) AS qc_late
  FROM qc_result WHERE lower(strip_accents(rtrim(assay, ' '))) = 'working dilution - plate reader v1.0' GROUP BY id_sample_tmp
), lineage AS (SELECT fc.id_sample_tmp, fc.id_iseq_flowcell_tmp, pm.id_iseq_product, pm.id_run, lm.instrument_model, fc.pipeline_id_lims, fc.bait_name, fc.cost_code, st.name AS sequenced_study_name
  FROM iseq_flowcell fc
  LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  LEFT JOIN (SELECT DISTINCT id_run, instrument_model FROM iseq_run_lane_metrics) lm ON lm.id_run = pm.id_run
  LEFT JOIN studies st ON st.id_study_tmp = fc.id_study_tmp
), attempt AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_sample_tmp ORDER BY id_iseq_flowcell_tmp NULLS LAST, id_run NULLS LAST,
    id_iseq_product NULLS LAST, instrument_model NULLS LAST) AS rn FROM lineage) WHERE rn = 1
), sf AS (
  SELECT c.id_sample_tmp, a.id_iseq_flowcell_tmp, a.id_iseq_product, a.id_run, c.id_study_tmp, st.name AS study_name, st.programme,
    st.faculty_sponsor, st.id_study_lims, st.data_access_group, (CASE WHEN regexp_full_match(replace(c.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(c.uuid_sample_lims, '-', '')) END) AS sample_uuid, a.pipeline_id_lims, a.bait_name,
    a.cost_code AS sequencing_cost_code, a.instrument_model, c.id_stock_resource_tmp, c.labware_human_barcode, d.qc_early, d.qc_late
  FROM chosen c JOIN studies st ON st.id_study_tmp = c.id_study_tmp
  LEFT JOIN dil d ON d.id_sample_tmp = c.id_sample_tmp
  LEFT JOIN attempt a ON a.id_sample_tmp = c.id_sample_tmp
  WHERE d.id_sample_tmp IS NULL OR d.r > 0
)
SELECT sf.labware_human_barcode, CASE WHEN len(list_distinct(list(irods.irods_root_collection))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(irods.irods_root_collection))), '; ') END AS irods_root_collections
FROM sf LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = sf.id_iseq_flowcell_tmp
LEFT JOIN irods_locations irods ON irods.id_product = pm.id_iseq_product
GROUP BY sf.labware_human_barcode
