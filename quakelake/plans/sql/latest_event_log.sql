-- Newest revision of every event id in event_log: greatest updated, NULL
-- losing; remaining ties go to the largest row, column by column.
SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, time, updated
FROM event_log
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
           elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
           sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, time DESC NULLS LAST
) = 1
