-- Late and out-of-window landings per window date.
WITH d AS (
  SELECT ingest_date, properties.time AS t,
         epoch_us(landed_at) - CAST(date_diff('day', DATE '1970-01-01', ingest_date + 1) AS BIGINT) * 86400000000 AS delay_us
  FROM quake_features
)
SELECT ingest_date, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_us > 2 * 86400000000) AS n_late,
       max(delay_us) / 86400000000.0 AS max_delay_days,
       count(*) FILTER (WHERE t IS NOT NULL AND CAST(floor(t / 86400000) AS BIGINT) <> date_diff('day', DATE '1970-01-01', ingest_date)) AS n_outside
FROM d GROUP BY ingest_date
