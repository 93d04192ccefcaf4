-- Age, referrals and tenure with NULL replaced by the saved medians.
SELECT event_id,
    coalesce(age::DOUBLE, (SELECT median FROM feature_stats WHERE feature = 'age')) AS age,
    coalesce(number_of_referrals::DOUBLE, (SELECT median FROM feature_stats WHERE feature = 'number_of_referrals')) AS number_of_referrals,
    coalesce(tenure_in_months::DOUBLE, (SELECT median FROM feature_stats WHERE feature = 'tenure_in_months')) AS tenure_in_months
FROM customer_events_raw
