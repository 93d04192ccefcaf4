-- RAW events newer than 2025-02-15 13:45:00 UTC, exactly and with the mark cut to its day.
SELECT 'exact' AS granularity, event_id, event_timestamp FROM customer_events_raw
WHERE event_timestamp > TIMESTAMPTZ '2025-02-15 13:45:00+00'
UNION ALL
SELECT 'day', event_id, event_timestamp FROM customer_events_raw
WHERE event_timestamp > TIMESTAMPTZ '2025-02-15 00:00:00+00'
