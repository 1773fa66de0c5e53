-- Days between first in-window stage times per sample subject.
WITH m AS (SELECT subject_id, min(CASE WHEN et = 'sample_manifest.updated' THEN occured_at END) AS a, min(CASE WHEN et = 'labware.received' THEN occured_at END) AS b, min(CASE WHEN et = 'order_made' THEN occured_at END) AS c, min(CASE WHEN et = 'library_start' THEN occured_at END) AS d, min(CASE WHEN et = 'library_complete' THEN occured_at END) AS e, min(CASE WHEN et = 'sequencing_start' THEN occured_at END) AS f, min(CASE WHEN et = 'sequencing_complete' THEN occured_at END) AS g FROM (SELECT subject_id, rtrim(lower(event_type), ' ') AS et, occured_at FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')) GROUP BY subject_id)
SELECT subject_id,
  (epoch_us(b) - epoch_us(a)) / 86400000000.0 AS upload_to_receipt,
  (epoch_us(d) - epoch_us(b)) / 86400000000.0 AS receipt_to_library_start,
  (epoch_us(e) - epoch_us(d)) / 86400000000.0 AS library_start_to_complete,
  (epoch_us(f) - epoch_us(e)) / 86400000000.0 AS library_complete_to_run_start,
  (epoch_us(g) - epoch_us(f)) / 86400000000.0 AS run_start_to_qc,
  (epoch_us(g) - epoch_us(b)) / 86400000000.0 AS receipt_to_qc
FROM m
