-- Composite sample ids held by more than one warehouse sample.
SELECT id_lims || '_' || id_sample_lims AS id_sample_lims_composite, count(*) AS samples,
  array_to_string(list_sort(list(id_sample_tmp)), ';') AS sample_ids
FROM samples WHERE id_lims || '_' || id_sample_lims IS NOT NULL
GROUP BY id_lims || '_' || id_sample_lims HAVING count(*) > 1
