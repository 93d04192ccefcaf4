-- Events at or before the latest event time of any earlier event id.
WITH p AS (
    SELECT event_id, event_timestamp,
        max(event_timestamp) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM customer_events_raw
)
SELECT event_id, event_timestamp, prior_max,
    (epoch_us(prior_max) - epoch_us(event_timestamp)) / 1e6 AS lag_seconds
FROM p WHERE prior_max IS NOT NULL AND (event_timestamp IS NULL OR event_timestamp <= prior_max)
