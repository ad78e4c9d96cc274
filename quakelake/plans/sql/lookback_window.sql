-- Cleaned rows after midnight UTC seven days before 2025-12-31.
SELECT * FROM event_log WHERE time > TIMESTAMPTZ '2025-12-24 00:00:00+00'
