-- Coordinate and property problems per window date.
WITH c AS (
  SELECT ingest_date, geometry.coordinates AS xs, properties AS p FROM quake_features
)
SELECT ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE xs IS NULL) AS n_no_coords,
       count(*) FILTER (WHERE xs IS NOT NULL AND len(xs) < 3) AS n_short,
       count(*) FILTER (WHERE xs IS NOT NULL AND (xs[1] IS NULL OR xs[2] IS NULL)) AS n_null_element,
       count(*) FILTER (WHERE xs[1] IS NOT NULL AND xs[2] IS NOT NULL
                        AND NOT (xs[2] BETWEEN -90 AND 90 AND xs[1] BETWEEN -180 AND 180)) AS n_out_of_range,
       count(*) FILTER (WHERE p.mag IS NULL) AS n_null_mag,
       count(*) FILTER (WHERE p.sig IS NULL) AS n_null_sig,
       count(*) FILTER (WHERE p.time IS NULL) AS n_null_time,
       count(*) FILTER (WHERE p.updated IS NULL) AS n_null_updated
FROM c GROUP BY ingest_date
