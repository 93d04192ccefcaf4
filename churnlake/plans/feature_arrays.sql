-- The 42 features of each scored event as one ordered list of doubles.
SELECT event_id, [gender::DOUBLE, married::DOUBLE, number_of_dependents::DOUBLE, phone_service::DOUBLE, multiple_lines::DOUBLE, internet_service::DOUBLE, online_security::DOUBLE, online_backup::DOUBLE, device_protection_plan::DOUBLE, premium_tech_support::DOUBLE, streaming_tv::DOUBLE, streaming_movies::DOUBLE, streaming_music::DOUBLE, unlimited_data::DOUBLE, paperless_billing::DOUBLE, offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE, contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE, internet_type_cable::DOUBLE, internet_type_dsl::DOUBLE, internet_type_fiber_optic::DOUBLE, internet_type_nan::DOUBLE, payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE, monthly_charge_log_scaled::DOUBLE, total_charges_log_scaled::DOUBLE, total_refunds_log_scaled::DOUBLE, total_extra_data_charges_log_scaled::DOUBLE, total_long_distance_charges_log_scaled::DOUBLE, total_revenue_log_scaled::DOUBLE, avg_monthly_long_distance_charges_log_scaled::DOUBLE, avg_monthly_gb_download_log_scaled::DOUBLE, age_scaled::DOUBLE, number_of_referrals_scaled::DOUBLE, tenure_in_months_scaled::DOUBLE] AS features
FROM scored_events
