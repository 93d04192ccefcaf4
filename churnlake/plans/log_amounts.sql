-- The eight amounts cleaned to non-negative doubles and their ln(1 + x).
SELECT event_id,
    CASE WHEN monthly_charge IS NULL OR monthly_charge < 0 THEN 0.0 ELSE monthly_charge::DOUBLE END AS monthly_charge,
    CASE WHEN total_charges IS NULL OR total_charges < 0 THEN 0.0 ELSE total_charges::DOUBLE END AS total_charges,
    CASE WHEN total_refunds IS NULL OR total_refunds < 0 THEN 0.0 ELSE total_refunds::DOUBLE END AS total_refunds,
    CASE WHEN total_extra_data_charges IS NULL OR total_extra_data_charges < 0 THEN 0.0 ELSE total_extra_data_charges::DOUBLE END AS total_extra_data_charges,
    CASE WHEN total_long_distance_charges IS NULL OR total_long_distance_charges < 0 THEN 0.0 ELSE total_long_distance_charges::DOUBLE END AS total_long_distance_charges,
    CASE WHEN total_revenue IS NULL OR total_revenue < 0 THEN 0.0 ELSE total_revenue::DOUBLE END AS total_revenue,
    CASE WHEN avg_monthly_long_distance_charges IS NULL OR avg_monthly_long_distance_charges < 0 THEN 0.0 ELSE avg_monthly_long_distance_charges::DOUBLE END AS avg_monthly_long_distance_charges,
    CASE WHEN avg_monthly_gb_download IS NULL OR avg_monthly_gb_download < 0 THEN 0.0 ELSE avg_monthly_gb_download::DOUBLE END AS avg_monthly_gb_download,
    ln(1 + CASE WHEN monthly_charge IS NULL OR monthly_charge < 0 THEN 0.0 ELSE monthly_charge::DOUBLE END) AS monthly_charge_log,
    ln(1 + CASE WHEN total_charges IS NULL OR total_charges < 0 THEN 0.0 ELSE total_charges::DOUBLE END) AS total_charges_log,
    ln(1 + CASE WHEN total_refunds IS NULL OR total_refunds < 0 THEN 0.0 ELSE total_refunds::DOUBLE END) AS total_refunds_log,
    ln(1 + CASE WHEN total_extra_data_charges IS NULL OR total_extra_data_charges < 0 THEN 0.0 ELSE total_extra_data_charges::DOUBLE END) AS total_extra_data_charges_log,
    ln(1 + CASE WHEN total_long_distance_charges IS NULL OR total_long_distance_charges < 0 THEN 0.0 ELSE total_long_distance_charges::DOUBLE END) AS total_long_distance_charges_log,
    ln(1 + CASE WHEN total_revenue IS NULL OR total_revenue < 0 THEN 0.0 ELSE total_revenue::DOUBLE END) AS total_revenue_log,
    ln(1 + CASE WHEN avg_monthly_long_distance_charges IS NULL OR avg_monthly_long_distance_charges < 0 THEN 0.0 ELSE avg_monthly_long_distance_charges::DOUBLE END) AS avg_monthly_long_distance_charges_log,
    ln(1 + CASE WHEN avg_monthly_gb_download IS NULL OR avg_monthly_gb_download < 0 THEN 0.0 ELSE avg_monthly_gb_download::DOUBLE END) AS avg_monthly_gb_download_log
FROM customer_events_raw
