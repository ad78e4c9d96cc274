-- Exact conversion of epoch milliseconds to timestamps.
SELECT id, properties.time AS time_ms, properties.updated AS updated_ms,
       epoch_ms(properties.time) AS time, epoch_ms(properties.updated) AS updated
FROM quake_features
