-- Plates of the run that ended last for each as_of; repeated rows count once.
WITH runs AS (
  SELECT s.run_id, s.as_of, max(e.logged_at) AS ended FROM refresh_log s JOIN refresh_log e ON e.run_id = s.run_id AND e.entry = 'end'
  WHERE s.entry = 'start' AND s.report = 'plate_progress' GROUP BY s.run_id, s.as_of
)
SELECT DISTINCT r.as_of, p.* FROM plate_snapshots p
JOIN (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY ended DESC, run_id DESC) = 1) r ON r.run_id = p.run_id
WHERE p.manifest_plate_barcode IS NOT NULL AND r.ended IS NOT NULL
