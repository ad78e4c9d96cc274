-- Nearest place's name, region and country for each de-duplicated event.
WITH events AS ({latest_event_log}),
nearest AS (
  SELECT e.id,
         arg_min(struct_pack(place_id := p.place_id, city := p.name, admin1 := p.admin1, cc := p.cc),
                 ((e.latitude - p.lat) * (e.latitude - p.lat) + (e.longitude - p.lon) * (e.longitude - p.lon), p.place_id)) AS best
  FROM events e JOIN places p ON TRUE
  WHERE e.latitude BETWEEN -90 AND 90 AND e.longitude BETWEEN -180 AND 180
    AND NOT isnan(e.latitude) AND NOT isnan(e.longitude)
  GROUP BY e.id
)
SELECT e.id, n.best.place_id AS place_id, n.best.city AS city, n.best.admin1 AS admin1, n.best.cc AS country_code
FROM events e LEFT JOIN nearest n USING (id)
