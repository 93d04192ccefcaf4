-- Dense row ids from 0 in event-time order, NULL last, then event id.
SELECT event_id, row_number() OVER (ORDER BY event_timestamp NULLS LAST, event_id) - 1 AS row_id
FROM customer_events_raw
