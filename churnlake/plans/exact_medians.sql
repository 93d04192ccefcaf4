-- Lower and interpolated medians of the numeric RAW columns.
SELECT 'age' AS column_name, count(age) AS non_null, quantile_disc(age::DOUBLE, 0.5) AS median_lower, quantile_cont(age::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'number_of_dependents' AS column_name, count(number_of_dependents) AS non_null, quantile_disc(number_of_dependents::DOUBLE, 0.5) AS median_lower, quantile_cont(number_of_dependents::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'number_of_referrals' AS column_name, count(number_of_referrals) AS non_null, quantile_disc(number_of_referrals::DOUBLE, 0.5) AS median_lower, quantile_cont(number_of_referrals::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'tenure_in_months' AS column_name, count(tenure_in_months) AS non_null, quantile_disc(tenure_in_months::DOUBLE, 0.5) AS median_lower, quantile_cont(tenure_in_months::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'monthly_charge' AS column_name, count(monthly_charge) AS non_null, quantile_disc(monthly_charge::DOUBLE, 0.5) AS median_lower, quantile_cont(monthly_charge::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'total_charges' AS column_name, count(total_charges) AS non_null, quantile_disc(total_charges::DOUBLE, 0.5) AS median_lower, quantile_cont(total_charges::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'total_revenue' AS column_name, count(total_revenue) AS non_null, quantile_disc(total_revenue::DOUBLE, 0.5) AS median_lower, quantile_cont(total_revenue::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
UNION ALL
SELECT 'avg_monthly_gb_download' AS column_name, count(avg_monthly_gb_download) AS non_null, quantile_disc(avg_monthly_gb_download::DOUBLE, 0.5) AS median_lower, quantile_cont(avg_monthly_gb_download::DOUBLE, 0.5) AS median_interpolated FROM customer_events_raw
