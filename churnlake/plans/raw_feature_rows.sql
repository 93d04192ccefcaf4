-- Feature rows of every RAW event, with lower medians and sample deviations
-- fitted on the same rows and the indicator vocabulary of category_levels.
WITH m AS (
    SELECT
    quantile_disc(age::DOUBLE, 0.5) AS age,
    quantile_disc(number_of_referrals::DOUBLE, 0.5) AS number_of_referrals,
    quantile_disc(tenure_in_months::DOUBLE, 0.5) AS tenure_in_months
    FROM customer_events_raw
),
v AS (
    SELECT
    r.event_id,
    CASE WHEN r.gender = 'Male' THEN 1 ELSE 0 END AS gender,
    CASE WHEN r.married = 'Yes' THEN 1 ELSE 0 END AS married,
    coalesce(r.number_of_dependents, 0)::INTEGER AS number_of_dependents,
    CASE WHEN r.phone_service = 'Yes' THEN 1 ELSE 0 END AS phone_service,
    CASE WHEN r.multiple_lines = 'Yes' THEN 1 ELSE 0 END AS multiple_lines,
    CASE WHEN r.internet_service = 'Yes' THEN 1 ELSE 0 END AS internet_service,
    CASE WHEN r.online_security = 'Yes' THEN 1 ELSE 0 END AS online_security,
    CASE WHEN r.online_backup = 'Yes' THEN 1 ELSE 0 END AS online_backup,
    CASE WHEN r.device_protection_plan = 'Yes' THEN 1 ELSE 0 END AS device_protection_plan,
    CASE WHEN r.premium_tech_support = 'Yes' THEN 1 ELSE 0 END AS premium_tech_support,
    CASE WHEN r.streaming_tv = 'Yes' THEN 1 ELSE 0 END AS streaming_tv,
    CASE WHEN r.streaming_movies = 'Yes' THEN 1 ELSE 0 END AS streaming_movies,
    CASE WHEN r.streaming_music = 'Yes' THEN 1 ELSE 0 END AS streaming_music,
    CASE WHEN r.unlimited_data = 'Yes' THEN 1 ELSE 0 END AS unlimited_data,
    CASE WHEN r.paperless_billing = 'Yes' THEN 1 ELSE 0 END AS paperless_billing,
    CASE WHEN r.offer = 'Offer A' THEN 1 ELSE 0 END AS offer_offer_a,
    CASE WHEN r.offer = 'Offer B' THEN 1 ELSE 0 END AS offer_offer_b,
    CASE WHEN r.offer = 'Offer C' THEN 1 ELSE 0 END AS offer_offer_c,
    CASE WHEN r.offer = 'Offer D' THEN 1 ELSE 0 END AS offer_offer_d,
    CASE WHEN r.offer = 'Offer E' THEN 1 ELSE 0 END AS offer_offer_e,
    CASE WHEN r.offer IS NULL THEN 1 ELSE 0 END AS offer_nan,
    CASE WHEN r.contract = 'Month-to-Month' THEN 1 ELSE 0 END AS contract_month_to_month,
    CASE WHEN r.contract = 'One Year' THEN 1 ELSE 0 END AS contract_one_year,
    CASE WHEN r.contract = 'Two Year' THEN 1 ELSE 0 END AS contract_two_year,
    CASE WHEN r.internet_type = 'Cable' THEN 1 ELSE 0 END AS internet_type_cable,
    CASE WHEN r.internet_type = 'DSL' THEN 1 ELSE 0 END AS internet_type_dsl,
    CASE WHEN r.internet_type = 'Fiber Optic' THEN 1 ELSE 0 END AS internet_type_fiber_optic,
    CASE WHEN r.internet_type IS NULL THEN 1 ELSE 0 END AS internet_type_nan,
    CASE WHEN r.payment_method = 'Bank Withdrawal' THEN 1 ELSE 0 END AS payment_method_bank_withdrawal,
    CASE WHEN r.payment_method = 'Credit Card' THEN 1 ELSE 0 END AS payment_method_credit_card,
    CASE WHEN r.payment_method = 'Mailed Check' THEN 1 ELSE 0 END AS payment_method_mailed_check,
    ln(1 + CASE WHEN r.monthly_charge IS NULL OR r.monthly_charge < 0 THEN 0 ELSE r.monthly_charge::DOUBLE END) AS monthly_charge_v,
    ln(1 + CASE WHEN r.total_charges IS NULL OR r.total_charges < 0 THEN 0 ELSE r.total_charges::DOUBLE END) AS total_charges_v,
    ln(1 + CASE WHEN r.total_refunds IS NULL OR r.total_refunds < 0 THEN 0 ELSE r.total_refunds::DOUBLE END) AS total_refunds_v,
    ln(1 + CASE WHEN r.total_extra_data_charges IS NULL OR r.total_extra_data_charges < 0 THEN 0 ELSE r.total_extra_data_charges::DOUBLE END) AS total_extra_data_charges_v,
    ln(1 + CASE WHEN r.total_long_distance_charges IS NULL OR r.total_long_distance_charges < 0 THEN 0 ELSE r.total_long_distance_charges::DOUBLE END) AS total_long_distance_charges_v,
    ln(1 + CASE WHEN r.total_revenue IS NULL OR r.total_revenue < 0 THEN 0 ELSE r.total_revenue::DOUBLE END) AS total_revenue_v,
    ln(1 + CASE WHEN r.avg_monthly_long_distance_charges IS NULL OR r.avg_monthly_long_distance_charges < 0 THEN 0 ELSE r.avg_monthly_long_distance_charges::DOUBLE END) AS avg_monthly_long_distance_charges_v,
    ln(1 + CASE WHEN r.avg_monthly_gb_download IS NULL OR r.avg_monthly_gb_download < 0 THEN 0 ELSE r.avg_monthly_gb_download::DOUBLE END) AS avg_monthly_gb_download_v,
    coalesce(r.age::DOUBLE, m.age, 0) AS age_v,
    coalesce(r.number_of_referrals::DOUBLE, m.number_of_referrals, 0) AS number_of_referrals_v,
    coalesce(r.tenure_in_months::DOUBLE, m.tenure_in_months, 0) AS tenure_in_months_v,
    CASE WHEN r.customer_status = 'Churned' THEN 1 ELSE 0 END AS customer_status,
    r.event_timestamp
    FROM customer_events_raw r CROSS JOIN m
),
mom AS (
    SELECT
    avg(monthly_charge_v) AS monthly_charge_m, stddev_samp(monthly_charge_v) AS monthly_charge_s,
    avg(total_charges_v) AS total_charges_m, stddev_samp(total_charges_v) AS total_charges_s,
    avg(total_refunds_v) AS total_refunds_m, stddev_samp(total_refunds_v) AS total_refunds_s,
    avg(total_extra_data_charges_v) AS total_extra_data_charges_m, stddev_samp(total_extra_data_charges_v) AS total_extra_data_charges_s,
    avg(total_long_distance_charges_v) AS total_long_distance_charges_m, stddev_samp(total_long_distance_charges_v) AS total_long_distance_charges_s,
    avg(total_revenue_v) AS total_revenue_m, stddev_samp(total_revenue_v) AS total_revenue_s,
    avg(avg_monthly_long_distance_charges_v) AS avg_monthly_long_distance_charges_m, stddev_samp(avg_monthly_long_distance_charges_v) AS avg_monthly_long_distance_charges_s,
    avg(avg_monthly_gb_download_v) AS avg_monthly_gb_download_m, stddev_samp(avg_monthly_gb_download_v) AS avg_monthly_gb_download_s,
    avg(age_v) AS age_m, stddev_samp(age_v) AS age_s,
    avg(number_of_referrals_v) AS number_of_referrals_m, stddev_samp(number_of_referrals_v) AS number_of_referrals_s,
    avg(tenure_in_months_v) AS tenure_in_months_m, stddev_samp(tenure_in_months_v) AS tenure_in_months_s
    FROM v
)
SELECT
    event_id,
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
    CASE WHEN mom.monthly_charge_s > 0 THEN (monthly_charge_v - mom.monthly_charge_m) / mom.monthly_charge_s ELSE 0 END AS monthly_charge_log_scaled,
    CASE WHEN mom.total_charges_s > 0 THEN (total_charges_v - mom.total_charges_m) / mom.total_charges_s ELSE 0 END AS total_charges_log_scaled,
    CASE WHEN mom.total_refunds_s > 0 THEN (total_refunds_v - mom.total_refunds_m) / mom.total_refunds_s ELSE 0 END AS total_refunds_log_scaled,
    CASE WHEN mom.total_extra_data_charges_s > 0 THEN (total_extra_data_charges_v - mom.total_extra_data_charges_m) / mom.total_extra_data_charges_s ELSE 0 END AS total_extra_data_charges_log_scaled,
    CASE WHEN mom.total_long_distance_charges_s > 0 THEN (total_long_distance_charges_v - mom.total_long_distance_charges_m) / mom.total_long_distance_charges_s ELSE 0 END AS total_long_distance_charges_log_scaled,
    CASE WHEN mom.total_revenue_s > 0 THEN (total_revenue_v - mom.total_revenue_m) / mom.total_revenue_s ELSE 0 END AS total_revenue_log_scaled,
    CASE WHEN mom.avg_monthly_long_distance_charges_s > 0 THEN (avg_monthly_long_distance_charges_v - mom.avg_monthly_long_distance_charges_m) / mom.avg_monthly_long_distance_charges_s ELSE 0 END AS avg_monthly_long_distance_charges_log_scaled,
    CASE WHEN mom.avg_monthly_gb_download_s > 0 THEN (avg_monthly_gb_download_v - mom.avg_monthly_gb_download_m) / mom.avg_monthly_gb_download_s ELSE 0 END AS avg_monthly_gb_download_log_scaled,
    CASE WHEN mom.age_s > 0 THEN (age_v - mom.age_m) / mom.age_s ELSE 0 END AS age_scaled,
    CASE WHEN mom.number_of_referrals_s > 0 THEN (number_of_referrals_v - mom.number_of_referrals_m) / mom.number_of_referrals_s ELSE 0 END AS number_of_referrals_scaled,
    CASE WHEN mom.tenure_in_months_s > 0 THEN (tenure_in_months_v - mom.tenure_in_months_m) / mom.tenure_in_months_s ELSE 0 END AS tenure_in_months_scaled,
    customer_status,
    event_timestamp
FROM v CROSS JOIN mom
