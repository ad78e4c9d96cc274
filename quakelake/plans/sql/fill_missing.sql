-- Zero-filled longitude, latitude and time (epoch ms); other NULLs and NaN kept.
SELECT id,
       coalesce(geometry.coordinates[1], 0.0) AS longitude, coalesce(geometry.coordinates[2], 0.0) AS latitude,
       geometry.coordinates[3] AS elevation, coalesce(properties.time, 0) AS time, properties.updated AS updated
FROM quake_features
