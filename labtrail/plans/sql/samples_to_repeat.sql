-- Sample subjects with failed sequencing QC and none passed, their next start and their plates.
WITH r AS (
  SELECT e.subject_id, e.subject_uuid_bin, e.wh_event_id, e.occured_at, lower(trim(m.value)) AS result
  FROM flat_events e JOIN event_metadata m ON m.event_id = e.wh_event_id AND lower(m.key) = 'result'
  WHERE e.occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(e.role_type), ' ') = 'sample' AND rtrim(lower(e.event_type), ' ') = 'sequencing_complete'
), f AS (
  SELECT subject_id, subject_uuid_bin, count(DISTINCT wh_event_id) AS failures, max(occured_at) AS last_failed FROM r
  WHERE result = 'failed' AND subject_id NOT IN (SELECT subject_id FROM r WHERE result = 'passed') GROUP BY ALL
)
SELECT subject_id, failures, last_failed,
  (SELECT min(e.occured_at) FROM flat_events e WHERE e.subject_id = f.subject_id AND e.occured_at > f.last_failed
    AND rtrim(lower(e.role_type), ' ') = 'sample' AND rtrim(lower(e.event_type), ' ') IN ('library_start', 'sequencing_start')) AS restarted_at,
  (SELECT string_agg(DISTINCT sr.labware_human_barcode, '; ' ORDER BY sr.labware_human_barcode) FROM samples s JOIN stock_resource sr USING (id_sample_tmp)
    WHERE lower(replace(s.uuid_sample_lims, '-', '')) = lower(hex(f.subject_uuid_bin))) AS stock_plates
FROM f
