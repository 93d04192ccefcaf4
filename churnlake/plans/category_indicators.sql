-- Indicator columns of the saved vocabulary for each RAW event.
SELECT event_id,
    CASE WHEN offer = 'Offer A' THEN 1 ELSE 0 END AS offer_offer_a,
    CASE WHEN offer = 'Offer B' THEN 1 ELSE 0 END AS offer_offer_b,
    CASE WHEN offer = 'Offer C' THEN 1 ELSE 0 END AS offer_offer_c,
    CASE WHEN offer = 'Offer D' THEN 1 ELSE 0 END AS offer_offer_d,
    CASE WHEN offer = 'Offer E' THEN 1 ELSE 0 END AS offer_offer_e,
    CASE WHEN offer IS NULL THEN 1 ELSE 0 END AS offer_nan,
    CASE WHEN contract = 'Month-to-Month' THEN 1 ELSE 0 END AS contract_month_to_month,
    CASE WHEN contract = 'One Year' THEN 1 ELSE 0 END AS contract_one_year,
    CASE WHEN contract = 'Two Year' THEN 1 ELSE 0 END AS contract_two_year,
    CASE WHEN internet_type = 'Cable' THEN 1 ELSE 0 END AS internet_type_cable,
    CASE WHEN internet_type = 'DSL' THEN 1 ELSE 0 END AS internet_type_dsl,
    CASE WHEN internet_type = 'Fiber Optic' THEN 1 ELSE 0 END AS internet_type_fiber_optic,
    CASE WHEN internet_type IS NULL THEN 1 ELSE 0 END AS internet_type_nan,
    CASE WHEN payment_method = 'Bank Withdrawal' THEN 1 ELSE 0 END AS payment_method_bank_withdrawal,
    CASE WHEN payment_method = 'Credit Card' THEN 1 ELSE 0 END AS payment_method_credit_card,
    CASE WHEN payment_method = 'Mailed Check' THEN 1 ELSE 0 END AS payment_method_mailed_check
FROM customer_events_raw
