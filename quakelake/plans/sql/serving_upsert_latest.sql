-- The serving table merged with the gold batch after 2025-05-29: one row per
-- id, greatest updated winning, the batch winning ties.
WITH batch AS ({gold_after_start}),
both_sides AS (
  SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, time, updated,
         country_code, sig_class, false AS from_batch
  FROM serving_events
  UNION ALL
  SELECT id, CAST(longitude AS FLOAT), CAST(latitude AS FLOAT), CAST(elevation AS FLOAT), title, place_description,
         sig, CAST(mag AS FLOAT), magType, time, updated, country_code, sig_class, true
  FROM batch
)
SELECT id, longitude, latitude, elevation, title, place_description, sig, mag, magType, time, updated, country_code, sig_class
FROM both_sides
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY updated DESC NULLS LAST, from_batch DESC, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
           elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
           sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, time DESC NULLS LAST,
           country_code DESC NULLS LAST, sig_class DESC NULLS LAST
) = 1
