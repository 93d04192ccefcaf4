-- NULLs, missing-value tokens and edge-padded texts per column of the extract.
SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls, count(*) FILTER (WHERE customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE customer_id <> regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL) AS nulls, count(*) FILTER (WHERE gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE gender <> regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'married' AS column_name, count(*) AS rows, count(*) FILTER (WHERE married IS NULL) AS nulls, count(*) FILTER (WHERE married IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE married <> regexp_replace(married, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'number_of_dependents' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number_of_dependents IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE city <> regexp_replace(city, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'zip_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zip_code IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'number_of_referrals' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number_of_referrals IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'tenure_in_months' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tenure_in_months IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'offer' AS column_name, count(*) AS rows, count(*) FILTER (WHERE offer IS NULL) AS nulls, count(*) FILTER (WHERE offer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE offer <> regexp_replace(offer, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'phone_service' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone_service IS NULL) AS nulls, count(*) FILTER (WHERE phone_service IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE phone_service <> regexp_replace(phone_service, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'avg_monthly_long_distance_charges' AS column_name, count(*) AS rows, count(*) FILTER (WHERE avg_monthly_long_distance_charges IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'multiple_lines' AS column_name, count(*) AS rows, count(*) FILTER (WHERE multiple_lines IS NULL) AS nulls, count(*) FILTER (WHERE multiple_lines IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE multiple_lines <> regexp_replace(multiple_lines, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'internet_service' AS column_name, count(*) AS rows, count(*) FILTER (WHERE internet_service IS NULL) AS nulls, count(*) FILTER (WHERE internet_service IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE internet_service <> regexp_replace(internet_service, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'internet_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE internet_type IS NULL) AS nulls, count(*) FILTER (WHERE internet_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE internet_type <> regexp_replace(internet_type, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'avg_monthly_gb_download' AS column_name, count(*) AS rows, count(*) FILTER (WHERE avg_monthly_gb_download IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'online_security' AS column_name, count(*) AS rows, count(*) FILTER (WHERE online_security IS NULL) AS nulls, count(*) FILTER (WHERE online_security IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE online_security <> regexp_replace(online_security, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'online_backup' AS column_name, count(*) AS rows, count(*) FILTER (WHERE online_backup IS NULL) AS nulls, count(*) FILTER (WHERE online_backup IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE online_backup <> regexp_replace(online_backup, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'device_protection_plan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE device_protection_plan IS NULL) AS nulls, count(*) FILTER (WHERE device_protection_plan IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE device_protection_plan <> regexp_replace(device_protection_plan, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'premium_tech_support' AS column_name, count(*) AS rows, count(*) FILTER (WHERE premium_tech_support IS NULL) AS nulls, count(*) FILTER (WHERE premium_tech_support IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE premium_tech_support <> regexp_replace(premium_tech_support, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'streaming_tv' AS column_name, count(*) AS rows, count(*) FILTER (WHERE streaming_tv IS NULL) AS nulls, count(*) FILTER (WHERE streaming_tv IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE streaming_tv <> regexp_replace(streaming_tv, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'streaming_movies' AS column_name, count(*) AS rows, count(*) FILTER (WHERE streaming_movies IS NULL) AS nulls, count(*) FILTER (WHERE streaming_movies IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE streaming_movies <> regexp_replace(streaming_movies, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'streaming_music' AS column_name, count(*) AS rows, count(*) FILTER (WHERE streaming_music IS NULL) AS nulls, count(*) FILTER (WHERE streaming_music IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE streaming_music <> regexp_replace(streaming_music, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'unlimited_data' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unlimited_data IS NULL) AS nulls, count(*) FILTER (WHERE unlimited_data IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE unlimited_data <> regexp_replace(unlimited_data, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'contract' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contract IS NULL) AS nulls, count(*) FILTER (WHERE contract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE contract <> regexp_replace(contract, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'paperless_billing' AS column_name, count(*) AS rows, count(*) FILTER (WHERE paperless_billing IS NULL) AS nulls, count(*) FILTER (WHERE paperless_billing IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE paperless_billing <> regexp_replace(paperless_billing, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'payment_method' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_method IS NULL) AS nulls, count(*) FILTER (WHERE payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE payment_method <> regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'monthly_charge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE monthly_charge IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'total_charges' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_charges IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'total_refunds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_refunds IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'total_extra_data_charges' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_extra_data_charges IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'total_long_distance_charges' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_long_distance_charges IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'total_revenue' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_revenue IS NULL) AS nulls, 0::BIGINT AS tokens, 0::BIGINT AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'customer_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_status IS NULL) AS nulls, count(*) FILTER (WHERE customer_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE customer_status <> regexp_replace(customer_status, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'churn_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE churn_category IS NULL) AS nulls, count(*) FILTER (WHERE churn_category IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE churn_category <> regexp_replace(churn_category, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
UNION ALL
SELECT 'churn_reason' AS column_name, count(*) AS rows, count(*) FILTER (WHERE churn_reason IS NULL) AS nulls, count(*) FILTER (WHERE churn_reason IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A')) AS tokens, count(*) FILTER (WHERE churn_reason <> regexp_replace(churn_reason, '^\s+|\s+$', '', 'g')) AS blank_padded FROM telecom_customers
