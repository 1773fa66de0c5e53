-- Working-dilution status and in-window first/last time per sample.
WITH d AS (
  SELECT id_sample_tmp, count(*) AS n, count(CASE WHEN recorded_at >= TIMESTAMP '2024-01-10 12:00:00' THEN 1 END) AS r,
    min(CASE WHEN recorded_at >= TIMESTAMP '2024-01-10 12:00:00' THEN recorded_at END) AS qc_early, max(CASE WHEN recorded_at >= TIMESTAMP '2024-01-10 12:00:00' THEN recorded_at END) AS qc_late
  FROM qc_result WHERE lower(strip_accents(rtrim(assay, ' '))) = 'working dilution - plate reader v1.0' GROUP BY id_sample_tmp
)
SELECT s.id_sample_tmp, coalesce(d.n, 0) AS dilution_results, coalesce(d.r, 0) AS recent_results, d.qc_early, d.qc_late,
  CASE WHEN coalesce(d.n, 0) = 0 THEN 'never' WHEN d.r > 0 THEN 'recent' ELSE 'stale' END AS status
FROM samples s LEFT JOIN d ON d.id_sample_tmp = s.id_sample_tmp
