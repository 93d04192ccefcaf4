-- Churn and revenue per yearly tenure cohort (0 for unknown or out-of-range tenure).
SELECT CASE WHEN tenure_in_months BETWEEN 1 AND 72 THEN ceil(tenure_in_months / 12.0) ELSE 0 END::INTEGER AS cohort,
    count(*) AS customers,
    count(*) FILTER (WHERE customer_status = 'Churned') AS churned,
    count(*) FILTER (WHERE customer_status = 'Joined') AS joined,
    count(*) FILTER (WHERE customer_status = 'Churned') / count(*) AS churn_rate,
    avg(total_revenue) AS avg_total_revenue
FROM telecom_customers GROUP BY 1
