-- The event log with exact repeated rows collapsed to one copy.
SELECT DISTINCT * FROM flat_events
