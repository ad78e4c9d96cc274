-- Cleaned rows in the window (2024-07-01, 2025-06-30].
SELECT * FROM event_log
WHERE time > TIMESTAMPTZ '2024-07-01 00:00:00+00' AND time <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
