-- Runs completed more than once, with the completion billing uses.
SELECT id_run, count(*) AS completions, min(date) AS first_completion, max(date) AS last_completion,
  min(CASE WHEN CAST(CAST(date AS DATE) AS TIMESTAMP) >= TIMESTAMP '2024-01-10 12:00:00' THEN date END) AS billed_date
FROM iseq_run_status WHERE lower(strip_accents(rtrim(description, ' '))) = 'qc complete'
GROUP BY id_run HAVING count(*) > 1
