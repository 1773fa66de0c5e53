-- Earliest in-window manifest creation per plate name.
SELECT subject_friendly_name AS labware_human_barcode, min(occured_at) AS manifest_created
FROM flat_events
WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'labware' AND rtrim(lower(event_type), ' ') = 'sample_manifest.created'
  AND subject_friendly_name IS NOT NULL
GROUP BY subject_friendly_name
