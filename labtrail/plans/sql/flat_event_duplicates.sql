-- Event-log rows present more than once, with their copy count.
SELECT wh_event_id, role_type, subject_id, event_type, occured_at, count(*) AS copies
FROM flat_events
GROUP BY wh_event_id, event_uuid_bin, event_type, occured_at, recorded_at, lims, user_identifier, role_type,
  subject_type, subject_id, subject_uuid_bin, subject_friendly_name
HAVING count(*) > 1
