-- Coordinates by position; NULL for missing arrays or elements.
SELECT id, landed_at, CAST(len(geometry.coordinates) AS INTEGER) AS n_coords,
       geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude, geometry.coordinates[3] AS elevation
FROM quake_features
