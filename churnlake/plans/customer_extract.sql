-- The 31 profile columns of the extract with missing-value tokens as NULL.
SELECT
    CASE WHEN gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE gender END AS gender,
    age,
    CASE WHEN married IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE married END AS married,
    number_of_dependents,
    number_of_referrals,
    tenure_in_months,
    CASE WHEN offer IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE offer END AS offer,
    CASE WHEN phone_service IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE phone_service END AS phone_service,
    avg_monthly_long_distance_charges,
    CASE WHEN multiple_lines IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE multiple_lines END AS multiple_lines,
    CASE WHEN internet_service IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE internet_service END AS internet_service,
    CASE WHEN internet_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE internet_type END AS internet_type,
    avg_monthly_gb_download,
    CASE WHEN online_security IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE online_security END AS online_security,
    CASE WHEN online_backup IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE online_backup END AS online_backup,
    CASE WHEN device_protection_plan IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE device_protection_plan END AS device_protection_plan,
    CASE WHEN premium_tech_support IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE premium_tech_support END AS premium_tech_support,
    CASE WHEN streaming_tv IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE streaming_tv END AS streaming_tv,
    CASE WHEN streaming_movies IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE streaming_movies END AS streaming_movies,
    CASE WHEN streaming_music IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE streaming_music END AS streaming_music,
    CASE WHEN unlimited_data IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE unlimited_data END AS unlimited_data,
    CASE WHEN contract IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE contract END AS contract,
    CASE WHEN paperless_billing IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE paperless_billing END AS paperless_billing,
    CASE WHEN payment_method IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE payment_method END AS payment_method,
    monthly_charge,
    total_charges,
    total_refunds,
    total_extra_data_charges,
    total_long_distance_charges,
    total_revenue,
    CASE WHEN customer_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A') THEN NULL ELSE customer_status END AS customer_status
FROM telecom_customers
