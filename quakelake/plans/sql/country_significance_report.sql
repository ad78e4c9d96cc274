-- Events per (country, class) since 2024-01-15, by brute-force nearest place.
WITH events AS ({latest_event_log}),
kept AS (
  SELECT * FROM events WHERE time > TIMESTAMPTZ '2024-01-15 00:00:00+00'
),
located AS (
  SELECT k.id, arg_min(p.cc, ((k.latitude - p.lat) * (k.latitude - p.lat) + (k.longitude - p.lon) * (k.longitude - p.lon), p.place_id)) AS country_code
  FROM kept k JOIN places p ON TRUE
  WHERE k.latitude BETWEEN -90 AND 90 AND k.longitude BETWEEN -180 AND 180
    AND NOT isnan(k.latitude) AND NOT isnan(k.longitude)
  GROUP BY k.id
)
SELECT l.country_code,
       CASE WHEN k.sig < 100 THEN 'Low' WHEN k.sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class,
       count(*) AS n_events, max(k.mag) AS max_mag, max(k.sig) AS max_sig
FROM kept k LEFT JOIN located l USING (id)
GROUP BY ALL
