-- Churn rate per value of contract, offer, internet type and payment method.
WITH c AS (
    SELECT CASE WHEN contract IN ('None', 'NA', '') THEN NULL ELSE contract END AS contract,
        CASE WHEN offer IN ('None', 'NA', '') THEN NULL ELSE offer END AS offer,
        CASE WHEN internet_type IN ('None', 'NA', '') THEN NULL ELSE internet_type END AS internet_type,
        CASE WHEN payment_method IN ('None', 'NA', '') THEN NULL ELSE payment_method END AS payment_method,
        customer_status = 'Churned' AS churned
    FROM telecom_customers
), s AS (
    SELECT 'contract' AS dimension, contract AS value, churned FROM c
    UNION ALL SELECT 'offer', offer, churned FROM c
    UNION ALL SELECT 'internet_type', internet_type, churned FROM c
    UNION ALL SELECT 'payment_method', payment_method, churned FROM c
)
SELECT dimension, value, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned,
    count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM s GROUP BY ALL
