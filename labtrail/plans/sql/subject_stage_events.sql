-- Distinct (event, sample subject) pairs of in-window lab-stage events.
SELECT DISTINCT wh_event_id, subject_id, event_type, occured_at, subject_uuid_bin
FROM flat_events
WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00' AND rtrim(lower(role_type), ' ') = 'sample' AND rtrim(lower(event_type), ' ') IN ('sample_manifest.updated', 'labware.received', 'order_made', 'library_start', 'library_complete', 'sequencing_start', 'sequencing_complete')
