-- Exact-match 0/1 codes of the 14 yes/no attributes of each RAW event.
SELECT event_id,
    CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS gender,
    CASE WHEN married = 'Yes' THEN 1 ELSE 0 END AS married,
    CASE WHEN phone_service = 'Yes' THEN 1 ELSE 0 END AS phone_service,
    CASE WHEN multiple_lines = 'Yes' THEN 1 ELSE 0 END AS multiple_lines,
    CASE WHEN internet_service = 'Yes' THEN 1 ELSE 0 END AS internet_service,
    CASE WHEN online_security = 'Yes' THEN 1 ELSE 0 END AS online_security,
    CASE WHEN online_backup = 'Yes' THEN 1 ELSE 0 END AS online_backup,
    CASE WHEN device_protection_plan = 'Yes' THEN 1 ELSE 0 END AS device_protection_plan,
    CASE WHEN premium_tech_support = 'Yes' THEN 1 ELSE 0 END AS premium_tech_support,
    CASE WHEN streaming_tv = 'Yes' THEN 1 ELSE 0 END AS streaming_tv,
    CASE WHEN streaming_movies = 'Yes' THEN 1 ELSE 0 END AS streaming_movies,
    CASE WHEN streaming_music = 'Yes' THEN 1 ELSE 0 END AS streaming_music,
    CASE WHEN unlimited_data = 'Yes' THEN 1 ELSE 0 END AS unlimited_data,
    CASE WHEN paperless_billing = 'Yes' THEN 1 ELSE 0 END AS paperless_billing
FROM customer_events_raw
