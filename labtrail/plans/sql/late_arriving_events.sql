-- Events whose first load came more than a day after they occurred.
WITH e AS (
  SELECT wh_event_id, min(recorded_at) AS recorded_at,
    arg_min_null(occured_at, recorded_at) AS occured_at, arg_min_null(event_type, recorded_at) AS event_type
  FROM flat_events GROUP BY wh_event_id
)
SELECT wh_event_id, event_type, occured_at, recorded_at,
  (epoch_us(recorded_at) - epoch_us(occured_at)) / 3600000000.0 AS delay_hours
FROM e WHERE (epoch_us(recorded_at) - epoch_us(occured_at)) / 3600000000.0 > 24
