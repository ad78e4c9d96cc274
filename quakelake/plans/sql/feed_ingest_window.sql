-- Every element of the latest usable response of every feed window, from the
-- first to the last window date: usable = HTTP 200 and a JSON object body;
-- latest by requested_at, ties to the larger request_id.
WITH usable AS (
  SELECT * FROM feed_responses
  WHERE coalesce(http_status = 200, false)
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
latest AS (
  SELECT arg_max(request_id, (requested_at, request_id)) AS request_id
  FROM usable GROUP BY feed, start_date, end_date
),
elements AS (
  SELECT u.start_date, u.feed, u.request_id, unnest(json_extract(u.body, '$.features[*]')) AS element
  FROM usable u JOIN latest l USING (request_id)
  WHERE json_type(u.body, '$.features') = 'ARRAY'
)
SELECT start_date AS ingest_date, feed, request_id,
       json_extract_string(element, '$.id') AS id,
       CAST(element AS VARCHAR) AS feature
FROM elements
