-- Newest revision per event with its UTC event date.
SELECT *, CAST(timezone('UTC', time) AS DATE) AS event_date FROM ({latest_event_log})
