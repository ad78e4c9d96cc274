-- One-day windows, from the first to the last window date, with no usable response.
WITH bounds AS (SELECT min(start_date) AS lo, max(start_date) AS hi FROM feed_responses),
grid AS (
  SELECT f.feed, CAST(d.d AS DATE) AS start_date
  FROM (SELECT DISTINCT feed FROM feed_responses) f,
       bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS d(d)
),
seen AS (
  SELECT feed, start_date, count(*) AS n_attempts,
         bool_or(coalesce(http_status = 200, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS covered,
         arg_max_null(http_status, (requested_at, request_id)) AS last_status
  FROM feed_responses WHERE end_date = start_date + 1
  GROUP BY feed, start_date
)
SELECT g.feed, g.start_date, coalesce(s.n_attempts, 0) AS n_attempts, CAST(s.last_status AS INTEGER) AS last_status
FROM grid g LEFT JOIN seen s USING (feed, start_date)
WHERE NOT coalesce(s.covered, false)
