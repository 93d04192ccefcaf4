-- Scaled features restored to units with the saved statistics, two decimals, halves even.
SELECT event_id,
    round_even((exp(monthly_charge_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'monthly_charge') + (SELECT mean FROM feature_stats WHERE feature = 'monthly_charge')) - 1) * 100, 0) / 100 AS monthly_charge,
    round_even((exp(total_charges_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'total_charges') + (SELECT mean FROM feature_stats WHERE feature = 'total_charges')) - 1) * 100, 0) / 100 AS total_charges,
    round_even((exp(total_refunds_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'total_refunds') + (SELECT mean FROM feature_stats WHERE feature = 'total_refunds')) - 1) * 100, 0) / 100 AS total_refunds,
    round_even((exp(total_extra_data_charges_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'total_extra_data_charges') + (SELECT mean FROM feature_stats WHERE feature = 'total_extra_data_charges')) - 1) * 100, 0) / 100 AS total_extra_data_charges,
    round_even((exp(total_long_distance_charges_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'total_long_distance_charges') + (SELECT mean FROM feature_stats WHERE feature = 'total_long_distance_charges')) - 1) * 100, 0) / 100 AS total_long_distance_charges,
    round_even((exp(total_revenue_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'total_revenue') + (SELECT mean FROM feature_stats WHERE feature = 'total_revenue')) - 1) * 100, 0) / 100 AS total_revenue,
    round_even((exp(avg_monthly_long_distance_charges_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'avg_monthly_long_distance_charges') + (SELECT mean FROM feature_stats WHERE feature = 'avg_monthly_long_distance_charges')) - 1) * 100, 0) / 100 AS avg_monthly_long_distance_charges,
    round_even((exp(avg_monthly_gb_download_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'avg_monthly_gb_download') + (SELECT mean FROM feature_stats WHERE feature = 'avg_monthly_gb_download')) - 1) * 100, 0) / 100 AS avg_monthly_gb_download,
    round_even((age_scaled * (SELECT std FROM feature_stats WHERE feature = 'age') + (SELECT mean FROM feature_stats WHERE feature = 'age')) * 100, 0) / 100 AS age,
    round_even((number_of_referrals_scaled * (SELECT std FROM feature_stats WHERE feature = 'number_of_referrals') + (SELECT mean FROM feature_stats WHERE feature = 'number_of_referrals')) * 100, 0) / 100 AS number_of_referrals,
    round_even((tenure_in_months_scaled * (SELECT std FROM feature_stats WHERE feature = 'tenure_in_months') + (SELECT mean FROM feature_stats WHERE feature = 'tenure_in_months')) * 100, 0) / 100 AS tenure_in_months
FROM scored_events
