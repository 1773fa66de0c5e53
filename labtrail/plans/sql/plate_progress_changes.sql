-- Plates that differ between each published night and the one before.
WITH h AS (
  WITH runs AS (
    SELECT s.run_id, s.as_of, max(e.logged_at) AS ended FROM refresh_log s JOIN refresh_log e ON e.run_id = s.run_id AND e.entry = 'end'
    WHERE s.entry = 'start' AND s.report = 'plate_progress' GROUP BY s.run_id, s.as_of
  )
  SELECT DISTINCT r.as_of, p.* EXCLUDE (run_id) FROM plate_snapshots p
  JOIN (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY ended DESC, run_id DESC) = 1) r ON r.run_id = p.run_id
  WHERE p.manifest_plate_barcode IS NOT NULL AND r.ended IS NOT NULL
), nights AS (
  SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of FROM (SELECT DISTINCT as_of FROM h)
), pairs AS (
  SELECT n.as_of, n.previous_as_of, p.manifest_plate_barcode, a, b FROM nights n
  JOIN (SELECT DISTINCT manifest_plate_barcode FROM h) p ON n.previous_as_of IS NOT NULL
  LEFT JOIN h a ON a.as_of = n.as_of AND a.manifest_plate_barcode = p.manifest_plate_barcode
  LEFT JOIN h b ON b.as_of = n.previous_as_of AND b.manifest_plate_barcode = p.manifest_plate_barcode
)
SELECT as_of, manifest_plate_barcode, previous_as_of,
  CASE WHEN b.as_of IS NULL THEN 'added' WHEN a.as_of IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN a.as_of IS NULL THEN b.study_id ELSE a.study_id END AS study_id,
  coalesce(a.order_made_samples, 0) - coalesce(b.order_made_samples, 0) AS order_made_change,
  coalesce(a.working_dilution_samples, 0) - coalesce(b.working_dilution_samples, 0) AS working_dilution_change,
  coalesce(a.library_start_samples, 0) - coalesce(b.library_start_samples, 0) AS library_start_change,
  coalesce(a.library_complete_samples, 0) - coalesce(b.library_complete_samples, 0) AS library_complete_change,
  coalesce(a.sequencing_run_start_samples, 0) - coalesce(b.sequencing_run_start_samples, 0) AS sequencing_run_start_change,
  coalesce(a.sequencing_qc_fail_samples, 0) - coalesce(b.sequencing_qc_fail_samples, 0) AS sequencing_qc_fail_change,
  coalesce(a.sequencing_qc_pass_samples, 0) - coalesce(b.sequencing_qc_pass_samples, 0) AS sequencing_qc_pass_change
FROM pairs WHERE (a.as_of IS NOT NULL OR b.as_of IS NOT NULL)
  AND (a.as_of IS NULL OR b.as_of IS NULL OR struct_update(a, as_of := NULL::TIMESTAMP) IS DISTINCT FROM struct_update(b, as_of := NULL::TIMESTAMP))
