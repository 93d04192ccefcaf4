-- Expected churners and monthly revenue at risk per decoded contract.
WITH s AS (
    SELECT CASE WHEN greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) IS NULL OR (coalesce(contract_month_to_month, 0) = 0 AND coalesce(contract_one_year, 0) = 0 AND coalesce(contract_two_year, 0) = 0) THEN NULL WHEN contract_month_to_month = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'Month-to-Month' WHEN contract_one_year = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'One Year' WHEN contract_two_year = greatest(contract_month_to_month::DOUBLE, contract_one_year::DOUBLE, contract_two_year::DOUBLE) THEN 'Two Year' ELSE NULL END AS contract,
        CASE WHEN isnan(churn_probability_class_1) THEN NULL ELSE churn_probability_class_1 END AS p,
        churn_prediction,
        exp(monthly_charge_log_scaled * (SELECT std FROM feature_stats WHERE feature = 'monthly_charge') + (SELECT mean FROM feature_stats WHERE feature = 'monthly_charge')) - 1 AS charge
    FROM scored_events
)
SELECT contract, count(*) AS events, coalesce(sum(p), 0) AS expected_churners,
    count(*) FILTER (WHERE churn_prediction = 1) AS predicted_churners,
    coalesce(sum(p * charge), 0) AS revenue_at_risk
FROM s GROUP BY contract
