-- RAW events with their stored prediction; unscored events kept.
SELECT r.event_id, r.event_timestamp, r.customer_status, s.event_id IS NOT NULL AS scored,
    s.churn_prediction, s.churn_probability_class_1
FROM customer_events_raw r LEFT JOIN scored_events s ON r.event_id = s.event_id
