-- Nearest place of every event_log row on raw degrees, ties to the lowest place_id.
WITH ok AS (
  SELECT DISTINCT latitude, longitude FROM event_log
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
),
nearest AS (
  SELECT o.latitude, o.longitude,
         arg_min(struct_pack(place_id := p.place_id, cc := p.cc),
                 ((o.latitude - p.lat) * (o.latitude - p.lat) + (o.longitude - p.lon) * (o.longitude - p.lon), p.place_id)) AS best
  FROM ok o JOIN places p ON TRUE
  GROUP BY o.latitude, o.longitude
)
SELECT e.id, e.latitude, e.longitude, n.best.place_id AS place_id, n.best.cc AS country_code
FROM event_log e LEFT JOIN nearest n ON e.latitude = n.latitude AND e.longitude = n.longitude
