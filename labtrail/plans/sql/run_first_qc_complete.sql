-- Earliest in-window QC-complete time per run (calendar date compared with the cutoff).
SELECT id_run, min(date) AS qc_complete_date FROM iseq_run_status
  WHERE lower(strip_accents(rtrim(description, ' '))) = 'qc complete' AND CAST(CAST(date AS DATE) AS TIMESTAMP) >= TIMESTAMP '2024-01-10 12:00:00'
  GROUP BY id_run
