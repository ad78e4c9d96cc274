-- Reason, feature count, usability and authority of every feed response.
WITH v AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object FROM feed_responses
),
r AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT is_object THEN 'malformed'
              WHEN coalesce(CASE WHEN is_object THEN json_array_length(body, '$.features') END, 0) = 0 THEN 'no_features'
              ELSE 'ok' END AS reason,
         CAST(CASE WHEN is_object THEN coalesce(json_array_length(body, '$.features'), 0) END AS INTEGER) AS n_features
  FROM v
),
u AS (SELECT *, reason IN ('ok', 'no_features') AS usable FROM r),
latest AS (
  SELECT arg_max_null(request_id, (requested_at, request_id)) AS request_id FROM u WHERE usable
  GROUP BY feed, start_date, end_date
)
SELECT request_id, feed, start_date, reason, n_features, usable,
       request_id IN (SELECT request_id FROM latest) AS is_latest
FROM u
