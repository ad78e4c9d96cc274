-- Per nearest-place country and UTC event date, from the newest revision of
-- every event: events that day and over the trailing seven days.
WITH events AS ({latest_event_log}),
located AS (
  SELECT e.id, arg_min(p.cc, ((e.latitude - p.lat) * (e.latitude - p.lat) + (e.longitude - p.lon) * (e.longitude - p.lon), p.place_id)) AS country_code
  FROM events e JOIN places p ON TRUE
  WHERE e.latitude BETWEEN -90 AND 90 AND e.longitude BETWEEN -180 AND 180
    AND NOT isnan(e.latitude) AND NOT isnan(e.longitude)
  GROUP BY e.id
),
daily AS (
  SELECT l.country_code, CAST(timezone('UTC', e.time) AS DATE) AS event_date,
         count(*) AS n_events, max(e.mag) AS max_mag
  FROM events e LEFT JOIN located l USING (id)
  GROUP BY ALL
)
SELECT country_code, event_date, n_events, max_mag,
       sum(n_events) OVER w AS n_events_7d,
       max(max_mag) OVER w AS max_mag_7d
FROM daily
WINDOW w AS (PARTITION BY country_code ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
