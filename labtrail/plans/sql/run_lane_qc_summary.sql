-- Lane QC outcomes per run.
SELECT id_run, min(instrument_model) AS instrument_model, count(*) AS lanes,
  count(CASE WHEN qc_seq = 1 THEN 1 END) AS passed, count(CASE WHEN qc_seq = 0 THEN 1 END) AS failed,
  count(CASE WHEN qc_seq NOT IN (0, 1) THEN 1 END) AS other, count(CASE WHEN qc_seq IS NULL THEN 1 END) AS undecided
FROM iseq_run_lane_metrics GROUP BY id_run
