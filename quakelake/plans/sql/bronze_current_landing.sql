-- Latest landing per (window date, id), with the number of rows landed.
SELECT ingest_date, id,
       max(landed_at) AS landed_at,
       arg_max_null(properties.updated, (landed_at, properties.updated, properties.mag, properties.sig)) AS updated,
       arg_max_null(properties.mag, (landed_at, properties.updated, properties.mag, properties.sig)) AS mag,
       arg_max_null(properties.sig, (landed_at, properties.updated, properties.mag, properties.sig)) AS sig,
       count(*) AS n_rows
FROM quake_features
GROUP BY ingest_date, id
