-- Churned rows per churn category and reason with their shares.
WITH c AS (
    SELECT CASE WHEN churn_category IN ('None', 'NA', '') THEN NULL ELSE churn_category END AS churn_category,
        CASE WHEN churn_reason IN ('None', 'NA', '') THEN NULL ELSE churn_reason END AS churn_reason
    FROM telecom_customers WHERE customer_status = 'Churned'
), p AS (
    SELECT churn_category, churn_reason, count(*) AS customers FROM c GROUP BY ALL
)
SELECT churn_category, churn_reason, customers,
    customers / sum(customers) OVER (PARTITION BY churn_category) AS share_of_category,
    customers / sum(customers) OVER () AS share_of_churned
FROM p
