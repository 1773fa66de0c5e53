-- Event-log rows at or after the cutoff (as_of 2026-01-10 12:00:00 minus two years).
SELECT * FROM flat_events WHERE occured_at >= TIMESTAMP '2024-01-10 12:00:00'
