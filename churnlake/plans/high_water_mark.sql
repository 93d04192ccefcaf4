-- Rows, NULL event times and the latest event time of RAW.
SELECT count(*) AS rows, count(*) FILTER (WHERE event_timestamp IS NULL) AS null_times, max(event_timestamp) AS mark
FROM customer_events_raw
