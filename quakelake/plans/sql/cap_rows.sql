-- The first 200 de-duplicated events by time, then id.
SELECT * FROM ({latest_event_log}) ORDER BY time, id LIMIT 200
