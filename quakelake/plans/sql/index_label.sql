-- Classes indexed by frequency among complete training rows; unseen classes get the next index.
WITH s AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 < 80 AS is_train FROM serving_events
),
t AS (
  SELECT sig_class, count(*) AS n_train FROM s
  WHERE is_train AND mag IS NOT NULL AND elevation IS NOT NULL AND sig_class IS NOT NULL
  GROUP BY sig_class
),
r AS (SELECT sig_class, n_train, CAST(row_number() OVER (ORDER BY n_train DESC, sig_class) - 1 AS DOUBLE) AS label FROM t)
SELECT c.sig_class, coalesce(r.n_train, 0) AS n_train, coalesce(r.label, (SELECT CAST(count(*) AS DOUBLE) FROM t)) AS label
FROM (SELECT DISTINCT sig_class FROM serving_events) c LEFT JOIN r USING (sig_class)
