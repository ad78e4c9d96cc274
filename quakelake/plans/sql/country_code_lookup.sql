-- Country of raw landed coordinates (latitude = element 1, longitude = element 0), no zero-filling.
WITH raw AS (
  SELECT id, landed_at, geometry.coordinates[2] AS latitude, geometry.coordinates[1] AS longitude
  FROM quake_features
),
ok AS (
  SELECT DISTINCT latitude, longitude FROM raw
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
),
nearest AS (
  SELECT o.latitude, o.longitude,
         arg_min(p.cc, ((o.latitude - p.lat) * (o.latitude - p.lat) + (o.longitude - p.lon) * (o.longitude - p.lon), p.place_id)) AS country_code
  FROM ok o JOIN places p ON TRUE
  GROUP BY o.latitude, o.longitude
)
SELECT r.id, r.landed_at, r.latitude, r.longitude, n.country_code
FROM raw r LEFT JOIN nearest n ON r.latitude = n.latitude AND r.longitude = n.longitude
