-- Scaling state of the extract: medians, means and population deviations per feature.
SELECT 'monthly_charge' AS feature, 'monthly_charge_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN monthly_charge IS NULL OR isnan(monthly_charge::DOUBLE) OR monthly_charge < 0 THEN 0 ELSE monthly_charge::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'total_charges' AS feature, 'total_charges_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN total_charges IS NULL OR isnan(total_charges::DOUBLE) OR total_charges < 0 THEN 0 ELSE total_charges::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'total_refunds' AS feature, 'total_refunds_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN total_refunds IS NULL OR isnan(total_refunds::DOUBLE) OR total_refunds < 0 THEN 0 ELSE total_refunds::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'total_extra_data_charges' AS feature, 'total_extra_data_charges_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN total_extra_data_charges IS NULL OR isnan(total_extra_data_charges::DOUBLE) OR total_extra_data_charges < 0 THEN 0 ELSE total_extra_data_charges::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'total_long_distance_charges' AS feature, 'total_long_distance_charges_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN total_long_distance_charges IS NULL OR isnan(total_long_distance_charges::DOUBLE) OR total_long_distance_charges < 0 THEN 0 ELSE total_long_distance_charges::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'total_revenue' AS feature, 'total_revenue_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN total_revenue IS NULL OR isnan(total_revenue::DOUBLE) OR total_revenue < 0 THEN 0 ELSE total_revenue::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'avg_monthly_long_distance_charges' AS feature, 'avg_monthly_long_distance_charges_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN avg_monthly_long_distance_charges IS NULL OR isnan(avg_monthly_long_distance_charges::DOUBLE) OR avg_monthly_long_distance_charges < 0 THEN 0 ELSE avg_monthly_long_distance_charges::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'avg_monthly_gb_download' AS feature, 'avg_monthly_gb_download_log_scaled' AS output_column, 'log1p' AS transform, NULL::DOUBLE AS median, avg(v) AS mean, stddev_pop(v) AS std, 0 AS ddof FROM (SELECT ln(1 + CASE WHEN avg_monthly_gb_download IS NULL OR isnan(avg_monthly_gb_download::DOUBLE) OR avg_monthly_gb_download < 0 THEN 0 ELSE avg_monthly_gb_download::DOUBLE END) AS v FROM telecom_customers)
UNION ALL
SELECT 'age', 'age_scaled', 'identity', m, avg(v), stddev_pop(v), 0 FROM (SELECT coalesce(age::DOUBLE, m) AS v, m FROM telecom_customers CROSS JOIN (SELECT coalesce(quantile_cont(age::DOUBLE, 0.5), 0) AS m FROM telecom_customers)) GROUP BY m
UNION ALL
SELECT 'number_of_referrals', 'number_of_referrals_scaled', 'identity', m, avg(v), stddev_pop(v), 0 FROM (SELECT coalesce(number_of_referrals::DOUBLE, m) AS v, m FROM telecom_customers CROSS JOIN (SELECT coalesce(quantile_cont(number_of_referrals::DOUBLE, 0.5), 0) AS m FROM telecom_customers)) GROUP BY m
UNION ALL
SELECT 'tenure_in_months', 'tenure_in_months_scaled', 'identity', m, avg(v), stddev_pop(v), 0 FROM (SELECT coalesce(tenure_in_months::DOUBLE, m) AS v, m FROM telecom_customers CROSS JOIN (SELECT coalesce(quantile_cont(tenure_in_months::DOUBLE, 0.5), 0) AS m FROM telecom_customers)) GROUP BY m
