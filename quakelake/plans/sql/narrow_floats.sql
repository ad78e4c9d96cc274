-- The cleaned log with its four doubles as 32-bit floats.
SELECT id, CAST(longitude AS FLOAT) AS longitude, CAST(latitude AS FLOAT) AS latitude,
       CAST(elevation AS FLOAT) AS elevation, title, place_description, sig, CAST(mag AS FLOAT) AS mag,
       magType, time, updated
FROM event_log
