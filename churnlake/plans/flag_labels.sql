-- Flag codes and the predicted class as labels; other codes give NULL.
SELECT event_id,
    CASE gender WHEN 1 THEN 'Male' WHEN 0 THEN 'Female' END AS gender,
    CASE married WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS married,
    CASE phone_service WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS phone_service,
    CASE multiple_lines WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS multiple_lines,
    CASE internet_service WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS internet_service,
    CASE online_security WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS online_security,
    CASE online_backup WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS online_backup,
    CASE device_protection_plan WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS device_protection_plan,
    CASE premium_tech_support WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS premium_tech_support,
    CASE streaming_tv WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS streaming_tv,
    CASE streaming_movies WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS streaming_movies,
    CASE streaming_music WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS streaming_music,
    CASE unlimited_data WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS unlimited_data,
    CASE paperless_billing WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS paperless_billing,
    CASE churn_prediction WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS churn_prediction
FROM scored_events
