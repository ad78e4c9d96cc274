-- Country codes indexed by row count (descending, ties by code); NULL gets the spare index.
WITH c AS (SELECT country_code, count(*) AS n_rows FROM serving_events GROUP BY country_code)
SELECT country_code, n_rows,
       CAST(row_number() OVER (ORDER BY country_code IS NULL, n_rows DESC, country_code) - 1 AS DOUBLE) AS country_idx
FROM c
