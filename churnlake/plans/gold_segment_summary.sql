-- Predicted churn per decoded contract and payment method.
WITH s AS (
    SELECT CASE WHEN greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) IS NULL OR (coalesce(contract_month_to_month, 0) = 0 AND coalesce(contract_one_year, 0) = 0 AND coalesce(contract_two_year, 0) = 0) THEN NULL WHEN contract_month_to_month = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'Month-to-Month' WHEN contract_one_year = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'One Year' WHEN contract_two_year = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'Two Year' ELSE NULL END AS contract, CASE WHEN greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) IS NULL OR (coalesce(payment_method_bank_withdrawal, 0) = 0 AND coalesce(payment_method_credit_card, 0) = 0 AND coalesce(payment_method_mailed_check, 0) = 0) THEN NULL WHEN payment_method_bank_withdrawal = greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) THEN 'Bank Withdrawal' WHEN payment_method_credit_card = greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) THEN 'Credit Card' WHEN payment_method_mailed_check = greatest(payment_method_bank_withdrawal::DOUBLE, payment_method_credit_card::DOUBLE, payment_method_mailed_check::DOUBLE) THEN 'Mailed Check' ELSE NULL END AS payment_method,
        CASE WHEN isnan(churn_probability_class_1) THEN NULL ELSE churn_probability_class_1 END AS p,
        churn_prediction
    FROM scored_events
)
SELECT contract, payment_method, count(*) AS events,
    count(*) FILTER (WHERE churn_prediction = 1) AS predicted_churners,
    count(*) FILTER (WHERE churn_prediction = 1) / count(*) AS churn_share,
    avg(p * 100) AS mean_churn_percent
FROM s GROUP BY ALL
