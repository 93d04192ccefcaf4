-- Scored events and predicted churners per UTC event date.
SELECT CAST(uploaded_date AS DATE) AS event_date, count(*) AS events,
    count(*) FILTER (WHERE churn_prediction = 1) AS predicted_churners,
    count(*) FILTER (WHERE churn_prediction = 1) / count(*) AS churn_share,
    avg(CASE WHEN isnan(churn_probability_class_1) THEN NULL ELSE churn_probability_class_1 END) AS mean_probability
FROM scored_events GROUP BY 1
