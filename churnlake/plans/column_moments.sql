-- Mean and sample and population deviations of the numeric RAW columns.
SELECT 'age' AS column_name, count(age) AS non_null, avg(age::DOUBLE) AS mean, stddev_samp(age::DOUBLE) AS std_sample, stddev_pop(age::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'number_of_dependents' AS column_name, count(number_of_dependents) AS non_null, avg(number_of_dependents::DOUBLE) AS mean, stddev_samp(number_of_dependents::DOUBLE) AS std_sample, stddev_pop(number_of_dependents::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'number_of_referrals' AS column_name, count(number_of_referrals) AS non_null, avg(number_of_referrals::DOUBLE) AS mean, stddev_samp(number_of_referrals::DOUBLE) AS std_sample, stddev_pop(number_of_referrals::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'tenure_in_months' AS column_name, count(tenure_in_months) AS non_null, avg(tenure_in_months::DOUBLE) AS mean, stddev_samp(tenure_in_months::DOUBLE) AS std_sample, stddev_pop(tenure_in_months::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'monthly_charge' AS column_name, count(monthly_charge) AS non_null, avg(monthly_charge::DOUBLE) AS mean, stddev_samp(monthly_charge::DOUBLE) AS std_sample, stddev_pop(monthly_charge::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'total_charges' AS column_name, count(total_charges) AS non_null, avg(total_charges::DOUBLE) AS mean, stddev_samp(total_charges::DOUBLE) AS std_sample, stddev_pop(total_charges::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'total_revenue' AS column_name, count(total_revenue) AS non_null, avg(total_revenue::DOUBLE) AS mean, stddev_samp(total_revenue::DOUBLE) AS std_sample, stddev_pop(total_revenue::DOUBLE) AS std_population FROM customer_events_raw
UNION ALL
SELECT 'avg_monthly_gb_download' AS column_name, count(avg_monthly_gb_download) AS non_null, avg(avg_monthly_gb_download::DOUBLE) AS mean, stddev_samp(avg_monthly_gb_download::DOUBLE) AS std_sample, stddev_pop(avg_monthly_gb_download::DOUBLE) AS std_population FROM customer_events_raw
