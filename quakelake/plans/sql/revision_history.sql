-- How each event was revised across its landings.
SELECT id, count(*) AS n_rows, count(DISTINCT properties.updated) AS n_versions,
       min(properties.updated) AS first_updated, max(properties.updated) AS last_updated,
       max(properties.mag) - min(properties.mag) AS mag_range,
       count(DISTINCT properties.time) AS n_times,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM quake_features
GROUP BY id
