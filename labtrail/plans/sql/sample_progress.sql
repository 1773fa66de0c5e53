-- Per-sample progress report: one row per composite sample id.
WITH ev AS (SELECT wh_event_id, rtrim(lower(event_type), ' ') AS et, occured_at, subject_uuid_bin FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')),
times AS (
  SELECT s.id_sample_tmp,
    min(CASE WHEN et = 'sample_manifest.updated' THEN occured_at END) AS manifest_uploaded,
    min(CASE WHEN et = 'labware.received' THEN occured_at END) AS labware_received,
    min(CASE WHEN et = 'order_made' THEN occured_at END) AS order_made,
    min(CASE WHEN et = 'library_start' THEN occured_at END) AS library_start,
    min(CASE WHEN et = 'library_complete' THEN occured_at END) AS library_complete,
    min(CASE WHEN et = 'sequencing_start' THEN occured_at END) AS sequencing_run_start,
    min(CASE WHEN et = 'sequencing_complete' THEN occured_at END) AS sequencing_qc_complete
  FROM ev JOIN samples s ON ev.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(s.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(s.uuid_sample_lims, '-', '')) END) GROUP BY s.id_sample_tmp
),
members AS (
  SELECT s.id_lims || '_' || s.id_sample_lims AS comp, s.id_sample_tmp, s.id_lims, s.id_sample_lims, s.lab_sample_id,
    s.name AS lab_sample_name, s.supplier_name, sr.id_stock_resource_tmp, sr.labware_human_barcode, st.name AS study_name,
    st.id_study_lims, st.programme, st.faculty_sponsor, st.data_access_group, t.* EXCLUDE (id_sample_tmp)
  FROM samples s JOIN times t ON t.id_sample_tmp = s.id_sample_tmp
  JOIN stock_resource sr ON sr.id_sample_tmp = s.id_sample_tmp
  JOIN studies st ON st.id_study_tmp = sr.id_study_tmp
  
),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comp ORDER BY id_sample_tmp, id_stock_resource_tmp) AS rn FROM members) WHERE rn = 1
),
lists AS (
  SELECT comp, CASE WHEN len(list_distinct(list(labware_human_barcode))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(labware_human_barcode))), '; ') END AS manifest_plate_barcode, CASE WHEN len(list_distinct(list(id_study_lims))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(id_study_lims))), '; ') END AS study_id,
    CASE WHEN len(list_distinct(list(programme))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(programme))), '; ') END AS programme, CASE WHEN len(list_distinct(list(faculty_sponsor))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(faculty_sponsor))), '; ') END AS faculty_sponsor, CASE WHEN len(list_distinct(list(data_access_group))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(data_access_group))), '; ') END AS data_access_group
  FROM members GROUP BY comp
),
mc AS (SELECT subject_friendly_name AS labware_human_barcode, min(occured_at) AS manifest_created FROM flat_events
  WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'labware' AND rtrim(lower(event_type), ' ') = 'sample_manifest.created' AND subject_friendly_name IS NOT NULL
  GROUP BY subject_friendly_name),
created AS (
  SELECT m.comp, min(mc.manifest_created) AS manifest_created FROM members m JOIN mc ON mc.labware_human_barcode = m.labware_human_barcode
  GROUP BY m.comp
),
ms AS (SELECT DISTINCT comp, id_sample_tmp FROM members),
lin AS (SELECT fc.id_sample_tmp, fc.id_iseq_flowcell_tmp, pm.id_iseq_product, pm.id_run, lm.instrument_model, fc.pipeline_id_lims, fc.bait_name, fc.cost_code, st.name AS sequenced_study_name
  FROM iseq_flowcell fc
  LEFT JOIN iseq_product_metrics pm ON pm.id_iseq_flowcell_tmp = fc.id_iseq_flowcell_tmp
  LEFT JOIN (SELECT DISTINCT id_run, instrument_model FROM iseq_run_lane_metrics) lm ON lm.id_run = pm.id_run
  LEFT JOIN studies st ON st.id_study_tmp = fc.id_study_tmp),
seql AS (
  SELECT ms.comp, CASE WHEN len(list_distinct(list(lin.sequenced_study_name))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(lin.sequenced_study_name))), '; ') END AS sequenced_study_name, CASE WHEN len(list_distinct(list(lin.pipeline_id_lims))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(lin.pipeline_id_lims))), '; ') END AS library_type,
    CASE WHEN len(list_distinct(list(lin.bait_name))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(lin.bait_name))), '; ') END AS bait_names, CASE WHEN len(list_distinct(list(lin.cost_code))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(lin.cost_code))), '; ') END AS sequencing_cost_code, CASE WHEN len(list_distinct(list(lin.instrument_model))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(lin.instrument_model))), '; ') END AS platform
  FROM ms JOIN lin ON lin.id_sample_tmp = ms.id_sample_tmp GROUP BY ms.comp
),
od AS (SELECT s.wh_event_id, s.subject_uuid_bin AS sample_uuid_bin, p.project_name, lt.library_type
  FROM (SELECT DISTINCT wh_event_id, subject_uuid_bin FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(event_type), ' ') = 'order_made' AND rtrim(lower(role_type), ' ') = 'sample') s
  LEFT JOIN (SELECT wh_event_id, arg_min_null(subject_friendly_name, subject_id) AS project_name FROM flat_events
             WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(event_type), ' ') = 'order_made' AND rtrim(lower(role_type), ' ') = 'project' GROUP BY wh_event_id) p
    ON p.wh_event_id = s.wh_event_id
  LEFT JOIN (SELECT event_id, min(value) AS library_type FROM event_metadata WHERE lower(key) = 'library_type' AND value IS NOT NULL GROUP BY event_id) lt
    ON lt.event_id = s.wh_event_id),
ol AS (
  SELECT ms.comp, CASE WHEN len(list_distinct(list(od.library_type))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(od.library_type))), '; ') END AS library_type_ordered, CASE WHEN len(list_distinct(list(od.project_name))) = 0 THEN NULL ELSE array_to_string(list_sort(list_distinct(list(od.project_name))), '; ') END AS project_name
  FROM od JOIN samples s2 ON od.sample_uuid_bin = (CASE WHEN regexp_full_match(replace(s2.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(s2.uuid_sample_lims, '-', '')) END) JOIN ms ON ms.id_sample_tmp = s2.id_sample_tmp
  GROUP BY ms.comp
),
dil AS (
  SELECT ms.comp, min(q.recorded_at) AS working_dilution FROM ms JOIN qc_result q ON q.id_sample_tmp = ms.id_sample_tmp
  WHERE lower(strip_accents(rtrim(q.assay, ' '))) = 'working dilution - plate reader v1.0' AND q.recorded_at >= TIMESTAMP '2024-01-10 12:00:00'
  GROUP BY ms.comp
)
SELECT c.comp AS id_sample_lims_composite, c.id_lims, c.id_sample_lims, c.lab_sample_id, c.lab_sample_name, c.supplier_name,
  c.study_name AS submitted_study_name, seql.sequenced_study_name, lists.manifest_plate_barcode, lists.study_id, lists.programme,
  lists.faculty_sponsor, lists.data_access_group, ol.library_type_ordered, seql.library_type, seql.bait_names, ol.project_name,
  seql.sequencing_cost_code, seql.platform, created.manifest_created, c.manifest_uploaded, c.labware_received, c.order_made,
  dil.working_dilution, c.library_start, c.library_complete, c.sequencing_run_start, c.sequencing_qc_complete
FROM chosen c
JOIN lists ON lists.comp IS NOT DISTINCT FROM c.comp
LEFT JOIN created ON created.comp IS NOT DISTINCT FROM c.comp
LEFT JOIN seql ON seql.comp IS NOT DISTINCT FROM c.comp
LEFT JOIN ol ON ol.comp IS NOT DISTINCT FROM c.comp
LEFT JOIN dil ON dil.comp IS NOT DISTINCT FROM c.comp
