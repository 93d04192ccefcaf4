-- Churn label of each RAW event.
SELECT event_id, CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END AS churn
FROM customer_events_raw
