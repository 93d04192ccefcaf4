-- Non-NULL flag, status and category values that the exact-match encoders reject.
WITH allowed AS (
    SELECT 'gender' AS column_name, 'Male' AS value
    UNION ALL SELECT 'gender' AS column_name, 'Female' AS value
    UNION ALL SELECT 'married' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'married' AS column_name, 'No' AS value
    UNION ALL SELECT 'phone_service' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'phone_service' AS column_name, 'No' AS value
    UNION ALL SELECT 'multiple_lines' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'multiple_lines' AS column_name, 'No' AS value
    UNION ALL SELECT 'internet_service' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'internet_service' AS column_name, 'No' AS value
    UNION ALL SELECT 'online_security' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'online_security' AS column_name, 'No' AS value
    UNION ALL SELECT 'online_backup' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'online_backup' AS column_name, 'No' AS value
    UNION ALL SELECT 'device_protection_plan' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'device_protection_plan' AS column_name, 'No' AS value
    UNION ALL SELECT 'premium_tech_support' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'premium_tech_support' AS column_name, 'No' AS value
    UNION ALL SELECT 'streaming_tv' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'streaming_tv' AS column_name, 'No' AS value
    UNION ALL SELECT 'streaming_movies' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'streaming_movies' AS column_name, 'No' AS value
    UNION ALL SELECT 'streaming_music' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'streaming_music' AS column_name, 'No' AS value
    UNION ALL SELECT 'unlimited_data' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'unlimited_data' AS column_name, 'No' AS value
    UNION ALL SELECT 'paperless_billing' AS column_name, 'Yes' AS value
    UNION ALL SELECT 'paperless_billing' AS column_name, 'No' AS value
    UNION ALL SELECT 'customer_status' AS column_name, 'Churned' AS value
    UNION ALL SELECT 'customer_status' AS column_name, 'Stayed' AS value
    UNION ALL SELECT 'customer_status' AS column_name, 'Joined' AS value
    UNION ALL SELECT column_name, level FROM category_levels WHERE level IS NOT NULL
), s AS (
    SELECT 'telecom_customers' AS table_name, 'gender' AS column_name, CASE WHEN gender IN ('None', 'NA', '') THEN NULL ELSE gender END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'married' AS column_name, CASE WHEN married IN ('None', 'NA', '') THEN NULL ELSE married END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'phone_service' AS column_name, CASE WHEN phone_service IN ('None', 'NA', '') THEN NULL ELSE phone_service END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'multiple_lines' AS column_name, CASE WHEN multiple_lines IN ('None', 'NA', '') THEN NULL ELSE multiple_lines END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'internet_service' AS column_name, CASE WHEN internet_service IN ('None', 'NA', '') THEN NULL ELSE internet_service END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'online_security' AS column_name, CASE WHEN online_security IN ('None', 'NA', '') THEN NULL ELSE online_security END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'online_backup' AS column_name, CASE WHEN online_backup IN ('None', 'NA', '') THEN NULL ELSE online_backup END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'device_protection_plan' AS column_name, CASE WHEN device_protection_plan IN ('None', 'NA', '') THEN NULL ELSE device_protection_plan END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'premium_tech_support' AS column_name, CASE WHEN premium_tech_support IN ('None', 'NA', '') THEN NULL ELSE premium_tech_support END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'streaming_tv' AS column_name, CASE WHEN streaming_tv IN ('None', 'NA', '') THEN NULL ELSE streaming_tv END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'streaming_movies' AS column_name, CASE WHEN streaming_movies IN ('None', 'NA', '') THEN NULL ELSE streaming_movies END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'streaming_music' AS column_name, CASE WHEN streaming_music IN ('None', 'NA', '') THEN NULL ELSE streaming_music END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'unlimited_data' AS column_name, CASE WHEN unlimited_data IN ('None', 'NA', '') THEN NULL ELSE unlimited_data END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'paperless_billing' AS column_name, CASE WHEN paperless_billing IN ('None', 'NA', '') THEN NULL ELSE paperless_billing END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'customer_status' AS column_name, CASE WHEN customer_status IN ('None', 'NA', '') THEN NULL ELSE customer_status END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'offer' AS column_name, CASE WHEN offer IN ('None', 'NA', '') THEN NULL ELSE offer END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'contract' AS column_name, CASE WHEN contract IN ('None', 'NA', '') THEN NULL ELSE contract END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'internet_type' AS column_name, CASE WHEN internet_type IN ('None', 'NA', '') THEN NULL ELSE internet_type END AS value FROM telecom_customers
    UNION ALL SELECT 'telecom_customers' AS table_name, 'payment_method' AS column_name, CASE WHEN payment_method IN ('None', 'NA', '') THEN NULL ELSE payment_method END AS value FROM telecom_customers
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'gender' AS column_name, gender AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'married' AS column_name, married AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'phone_service' AS column_name, phone_service AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'multiple_lines' AS column_name, multiple_lines AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'internet_service' AS column_name, internet_service AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'online_security' AS column_name, online_security AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'online_backup' AS column_name, online_backup AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'device_protection_plan' AS column_name, device_protection_plan AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'premium_tech_support' AS column_name, premium_tech_support AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'streaming_tv' AS column_name, streaming_tv AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'streaming_movies' AS column_name, streaming_movies AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'streaming_music' AS column_name, streaming_music AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'unlimited_data' AS column_name, unlimited_data AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'paperless_billing' AS column_name, paperless_billing AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'customer_status' AS column_name, customer_status AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'offer' AS column_name, offer AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'contract' AS column_name, contract AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'internet_type' AS column_name, internet_type AS value FROM customer_events_raw
    UNION ALL SELECT 'customer_events_raw' AS table_name, 'payment_method' AS column_name, payment_method AS value FROM customer_events_raw
), c AS (
    SELECT table_name, column_name, value, count(*) AS rows FROM s WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c.table_name, c.column_name, c.value,
    CASE WHEN EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = c.column_name
                      AND lower(a.value) = lower(regexp_replace(c.value, '^\s+|\s+$', '', 'g'))) THEN 'variant' ELSE 'unknown' END AS kind,
    c.rows
FROM c
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = c.column_name AND a.value = c.value)
