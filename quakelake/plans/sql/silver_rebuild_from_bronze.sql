-- All of bronze cleaned, newest revision per event, with its UTC event date.
WITH flat AS (
  SELECT id,
         coalesce(geometry.coordinates[1], 0.0) AS longitude, coalesce(geometry.coordinates[2], 0.0) AS latitude,
         geometry.coordinates[3] AS elevation, properties.title AS title, properties.place AS place_description,
         properties.sig AS sig, properties.mag AS mag, properties.magType AS magType,
         epoch_ms(coalesce(properties.time, 0)) AS time, epoch_ms(properties.updated) AS updated
  FROM quake_features
)
SELECT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM flat
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY updated DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
           elevation DESC NULLS LAST, title DESC NULLS LAST, place_description DESC NULLS LAST,
           sig DESC NULLS LAST, mag DESC NULLS LAST, magType DESC NULLS LAST, time DESC NULLS LAST
) = 1
