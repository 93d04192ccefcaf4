-- Rows per value of every profile column of the extract; missing tokens count as NULL.
WITH s AS (
SELECT 'gender' AS column_name, CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE gender END AS value FROM telecom_customers
UNION ALL
SELECT 'age' AS column_name, age::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'married' AS column_name, CASE WHEN married IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE married END AS value FROM telecom_customers
UNION ALL
SELECT 'number_of_dependents' AS column_name, number_of_dependents::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'number_of_referrals' AS column_name, number_of_referrals::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'tenure_in_months' AS column_name, tenure_in_months::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'offer' AS column_name, CASE WHEN offer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE offer END AS value FROM telecom_customers
UNION ALL
SELECT 'phone_service' AS column_name, CASE WHEN phone_service IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE phone_service END AS value FROM telecom_customers
UNION ALL
SELECT 'avg_monthly_long_distance_charges' AS column_name, avg_monthly_long_distance_charges::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'multiple_lines' AS column_name, CASE WHEN multiple_lines IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE multiple_lines END AS value FROM telecom_customers
UNION ALL
SELECT 'internet_service' AS column_name, CASE WHEN internet_service IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE internet_service END AS value FROM telecom_customers
UNION ALL
SELECT 'internet_type' AS column_name, CASE WHEN internet_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE internet_type END AS value FROM telecom_customers
UNION ALL
SELECT 'avg_monthly_gb_download' AS column_name, avg_monthly_gb_download::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'online_security' AS column_name, CASE WHEN online_security IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE online_security END AS value FROM telecom_customers
UNION ALL
SELECT 'online_backup' AS column_name, CASE WHEN online_backup IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE online_backup END AS value FROM telecom_customers
UNION ALL
SELECT 'device_protection_plan' AS column_name, CASE WHEN device_protection_plan IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE device_protection_plan END AS value FROM telecom_customers
UNION ALL
SELECT 'premium_tech_support' AS column_name, CASE WHEN premium_tech_support IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE premium_tech_support END AS value FROM telecom_customers
UNION ALL
SELECT 'streaming_tv' AS column_name, CASE WHEN streaming_tv IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE streaming_tv END AS value FROM telecom_customers
UNION ALL
SELECT 'streaming_movies' AS column_name, CASE WHEN streaming_movies IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE streaming_movies END AS value FROM telecom_customers
UNION ALL
SELECT 'streaming_music' AS column_name, CASE WHEN streaming_music IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE streaming_music END AS value FROM telecom_customers
UNION ALL
SELECT 'unlimited_data' AS column_name, CASE WHEN unlimited_data IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE unlimited_data END AS value FROM telecom_customers
UNION ALL
SELECT 'contract' AS column_name, CASE WHEN contract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE contract END AS value FROM telecom_customers
UNION ALL
SELECT 'paperless_billing' AS column_name, CASE WHEN paperless_billing IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE paperless_billing END AS value FROM telecom_customers
UNION ALL
SELECT 'payment_method' AS column_name, CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE payment_method END AS value FROM telecom_customers
UNION ALL
SELECT 'monthly_charge' AS column_name, monthly_charge::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'total_charges' AS column_name, total_charges::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'total_refunds' AS column_name, total_refunds::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'total_extra_data_charges' AS column_name, total_extra_data_charges::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'total_long_distance_charges' AS column_name, total_long_distance_charges::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'total_revenue' AS column_name, total_revenue::VARCHAR AS value FROM telecom_customers
UNION ALL
SELECT 'customer_status' AS column_name, CASE WHEN customer_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_status END AS value FROM telecom_customers
)
SELECT column_name, value, count(*) AS n FROM s GROUP BY ALL
