-- Per plate and stage: distinct linked samples, first/last time, passed/failed samples.
WITH ev AS (SELECT wh_event_id, rtrim(lower(event_type), ' ') AS et, occured_at, subject_uuid_bin FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')),
res AS (SELECT DISTINCT event_id, lower(trim(value)) AS result FROM event_metadata WHERE lower(key) = 'result'),
j AS (
  SELECT sr.labware_human_barcode, ev.et, s.id_sample_tmp, ev.occured_at, res.result
  FROM ev JOIN samples s ON ev.subject_uuid_bin = (CASE WHEN regexp_full_match(replace(s.uuid_sample_lims, '-', ''), '[0-9a-fA-F]{32}') THEN unhex(replace(s.uuid_sample_lims, '-', '')) END)
  JOIN stock_resource sr ON sr.id_sample_tmp = s.id_sample_tmp AND sr.labware_human_barcode IS NOT NULL
  LEFT JOIN res ON res.event_id = ev.wh_event_id AND ev.et = 'sequencing_complete'
)
SELECT labware_human_barcode, et AS stage, count(DISTINCT id_sample_tmp) AS samples, min(occured_at) AS first_time,
  max(occured_at) AS last_time, count(DISTINCT CASE WHEN result = 'passed' THEN id_sample_tmp END) AS passed_samples,
  count(DISTINCT CASE WHEN result = 'failed' THEN id_sample_tmp END) AS failed_samples
FROM j GROUP BY labware_human_barcode, et
