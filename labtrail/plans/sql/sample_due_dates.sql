-- Unfinished sample subjects, their furthest stage, and the lower median wait of finished subjects from there.
WITH m AS (
  PIVOT (SELECT subject_id, rtrim(lower(event_type), ' ') AS et, occured_at FROM flat_events
    WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample')
  ON et IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
  USING min(occured_at) GROUP BY subject_id
), stages AS (
  SELECT subject_id, "sequencing_complete" AS done, unnest([
    {'n': 1, 'stage': 'manifest_uploaded', 't': "sample_manifest.updated"}, {'n': 2, 'stage': 'labware_received', 't': "labware.received"},
    {'n': 3, 'stage': 'order_made', 't': "order_made"}, {'n': 4, 'stage': 'library_start', 't': "library_start"},
    {'n': 5, 'stage': 'library_complete', 't': "library_complete"}, {'n': 6, 'stage': 'sequencing_run_start', 't': "sequencing_start"}], recursive := true)
  FROM m
), waits AS (
  SELECT stage, quantile_disc(epoch_us(done) - epoch_us(t), 0.5) AS wait FROM stages WHERE done >= t GROUP BY stage
), waiting AS (
  SELECT subject_id, max_by(stage, n) AS stage, max_by(t, n) AS reached_at FROM stages WHERE done IS NULL AND t IS NOT NULL GROUP BY subject_id
)
SELECT subject_id, stage, reached_at, reached_at + to_microseconds(wait) AS expected_at,
  coalesce(reached_at + to_microseconds(wait) < TIMESTAMP '2026-01-10 12:00:00', false) AS overdue
FROM waiting LEFT JOIN waits USING (stage)
