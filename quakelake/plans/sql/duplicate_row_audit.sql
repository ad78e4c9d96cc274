-- Exact duplicate rows and repeated ids per window date.
WITH rows_per_date AS (SELECT ingest_date, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM quake_features) GROUP BY ingest_date),
ids AS (
  SELECT ingest_date, sum(n) AS n_rows, count(*) AS n_ids, count(*) FILTER (WHERE n > 1) AS n_repeated_ids
  FROM (SELECT ingest_date, id, count(*) AS n FROM quake_features GROUP BY ingest_date, id)
  GROUP BY ingest_date
)
SELECT i.ingest_date, CAST(i.n_rows AS BIGINT) AS n_rows, r.n_distinct_rows,
       CAST(i.n_rows - r.n_distinct_rows AS BIGINT) AS n_duplicate_rows, i.n_ids, i.n_repeated_ids
FROM ids i JOIN rows_per_date r USING (ingest_date)
