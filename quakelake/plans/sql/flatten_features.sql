-- The eleven cleaned fields of every landed feature, times in epoch ms.
SELECT id,
       geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude, geometry.coordinates[3] AS elevation,
       properties.title AS title, properties.place AS place_description, properties.sig AS sig,
       properties.mag AS mag, properties.magType AS magType, properties.time AS time, properties.updated AS updated
FROM quake_features
