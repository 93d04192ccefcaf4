-- Each indicator group collapsed to the level of its largest indicator.
SELECT event_id,
    CASE WHEN greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) IS NULL OR (coalesce(offer_offer_a, 0) = 0 AND coalesce(offer_offer_b, 0) = 0 AND coalesce(offer_offer_c, 0) = 0 AND coalesce(offer_offer_d, 0) = 0 AND coalesce(offer_offer_e, 0) = 0 AND coalesce(offer_nan, 0) = 0) THEN NULL WHEN offer_offer_a = greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) THEN 'Offer A' WHEN offer_offer_b = greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) THEN 'Offer B' WHEN offer_offer_c = greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) THEN 'Offer C' WHEN offer_offer_d = greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) THEN 'Offer D' WHEN offer_offer_e = greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) THEN 'Offer E' WHEN offer_nan = greatest(offer_offer_a::DOUBLE, offer_offer_b::DOUBLE, offer_offer_c::DOUBLE, offer_offer_d::DOUBLE, offer_offer_e::DOUBLE, offer_nan::DOUBLE) THEN NULL ELSE NULL END AS offer,
    CASE WHEN greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) IS NULL OR (coalesce(contract_month_to_month, 0) = 0 AND coalesce(contract_one_year, 0) = 0 AND coalesce(contract_two_year, 0) = 0) THEN NULL WHEN contract_month_to_month = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'Month-to-Month' WHEN contract_one_year = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'One Year' WHEN contract_two_year = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'Two Year' ELSE NULL END AS contract,
    CASE WHEN greatest(internet_type_cable::DOUBLE, internet_type_dsl::DOUBLE, internet_type_fiber_optic::DOUBLE, internet_type_nan::DOUBLE) IS NULL OR (coalesce(internet_type_cable, 0) = 0 AND coalesce(internet_type_dsl, 0) = 0 AND coalesce(internet_type_fiber_optic, 0) = 0 AND coalesce(internet_type_nan, 0) = 0) THEN NULL WHEN internet_type_cable = greatest(internet_type_cable::DOUBLE, internet_type_dsl::DOUBLE, internet_type_fiber_optic::DOUBLE, internet_type_nan::DOUBLE) THEN 'Cable' WHEN internet_type_dsl = greatest(internet_type_cable::DOUBLE, internet_type_dsl::DOUBLE, internet_type_fiber_optic::DOUBLE, internet_type_nan::DOUBLE) THEN 'DSL' WHEN internet_type_fiber_optic = greatest(internet_type_cable::DOUBLE, internet_type_dsl::DOUBLE, internet_type_fiber_optic::DOUBLE, internet_type_nan::DOUBLE) THEN 'Fiber Optic' WHEN internet_type_nan = greatest(internet_type_cable::DOUBLE, internet_type_dsl::DOUBLE, internet_type_fiber_optic::DOUBLE, internet_type_nan::DOUBLE) THEN NULL ELSE NULL END AS internet_type,
    CASE WHEN greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) IS NULL OR (coalesce(payment_method_bank_withdrawal, 0) = 0 AND coalesce(payment_method_credit_card, 0) = 0 AND coalesce(payment_method_mailed_check, 0) = 0) THEN NULL WHEN payment_method_bank_withdrawal = greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) THEN 'Bank Withdrawal' WHEN payment_method_credit_card = greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) THEN 'Credit Card' WHEN payment_method_mailed_check = greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) THEN 'Mailed Check' ELSE NULL END AS payment_method
FROM scored_events
