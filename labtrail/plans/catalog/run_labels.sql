-- Per lane: the billing labels of its lane, its run and the run's parameter document.
-- A document counts if it is well-formed with one root element: its body, put inside an element of its own, must parse
-- and hold that root and nothing beside it.  xpath sees no other document, since it fails on malformed ones.
SELECT lm.id_run, lm.position,
  CASE WHEN lower(lm.instrument_model) = 'miseq'
    THEN substring_index(substring_index(lm.flowcell_barcode, '-', 2), '-', -1) END AS reagent_kit_barcode,
  CASE lm.qc_seq WHEN 1 THEN 'passed' WHEN 0 THEN 'failed' ELSE string(lm.qc_seq) END AS qc_outcome,
  CASE lower(r.rp__sbs_consumable_version) WHEN '1' THEN 'v1' WHEN '3' THEN 'v1.5' ELSE r.rp__sbs_consumable_version END AS v1_1_5,
  CASE lower(r.rp__workflow_type) WHEN 'novaseqxp' THEN 'XP' WHEN 'novaseqstandard' THEN 'No XP' ELSE r.rp__workflow_type END AS xp,
  r.rp__workflow_type AS workflow_type, r.rp__flow_cell_mode AS sp,
  r.rp__read1_number_of_cycles AS read1, r.rp__read2_number_of_cycles AS read2,
  r.sbs_cycle_kit,
  IF(contains(lower(r.recipe), '_customprimer_'), 'Yes', 'No') AS custom_primer_used,
  substring_index(r.reagent, ' ', 1) AS kit_type,
  substring_index(r.reagent, ' ', -1) AS cycle_number
FROM ${iseq_run_lane_metrics} lm
LEFT JOIN (
  SELECT *,
    CASE WHEN single_root THEN array_join(xpath(body, '//SbsCycleKit/text()'), ' ') END AS sbs_cycle_kit,
    CASE WHEN single_root THEN array_join(xpath(body, '//RecipeVersion/text()'), ' ') END AS recipe,
    CASE WHEN single_root THEN array_join(xpath(body, '//ConsumableInfo[Type="Reagent"]/Name/text()'), ' ') END AS reagent
  FROM (
    SELECT *,
      CASE WHEN NOT contains(run_parameters_xml, '</run_document>') AND from_xml(body, 'malformed STRING', map('mode', 'PERMISSIVE', 'columnNameOfCorruptRecord', 'malformed')).malformed IS NULL
        THEN xpath_boolean(body, 'count(/run_document/*) = 1 and not(/run_document/text()[normalize-space(.)])') ELSE false END AS single_root
    FROM (
      SELECT *, concat('<run_document>', regexp_replace(trim(BOTH ' \t\r\n' FROM run_parameters_xml),
        '^(<[?]xml[^>]*[?]>)?\\s*(<!DOCTYPE[^>\\[]*>)?', ''), '</run_document>') AS body
      FROM ${iseq_runs}
    )
  )
) r ON r.id_run = lm.id_run
