-- The 100 stored events with the highest churn probability, ties by event id.
SELECT row_number() OVER (ORDER BY churn_probability_class_1 DESC, event_id)::INTEGER AS rank,
    event_id, uploaded_date, churn_probability_class_1
FROM scored_events
WHERE churn_probability_class_1 IS NOT NULL AND NOT isnan(churn_probability_class_1)
ORDER BY churn_probability_class_1 DESC, event_id
LIMIT 100
