-- Features and event time of stored rows newer than 2025-02-15 00:00:00 UTC.
SELECT event_id, uploaded_date,
    gender,
    married,
    number_of_dependents,
    phone_service,
    multiple_lines,
    internet_service,
    online_security,
    online_backup,
    device_protection_plan,
    premium_tech_support,
    streaming_tv,
    streaming_movies,
    streaming_music,
    unlimited_data,
    paperless_billing,
    offer_offer_a,
    offer_offer_b,
    offer_offer_c,
    offer_offer_d,
    offer_offer_e,
    offer_nan,
    contract_month_to_month,
    contract_one_year,
    contract_two_year,
    internet_type_cable,
    internet_type_dsl,
    internet_type_fiber_optic,
    internet_type_nan,
    payment_method_bank_withdrawal,
    payment_method_credit_card,
    payment_method_mailed_check,
    monthly_charge_log_scaled,
    total_charges_log_scaled,
    total_refunds_log_scaled,
    total_extra_data_charges_log_scaled,
    total_long_distance_charges_log_scaled,
    total_revenue_log_scaled,
    avg_monthly_long_distance_charges_log_scaled,
    avg_monthly_gb_download_log_scaled,
    age_scaled,
    number_of_referrals_scaled,
    tenure_in_months_scaled
FROM scored_events
WHERE uploaded_date > TIMESTAMPTZ '2025-02-15 00:00:00+00'
