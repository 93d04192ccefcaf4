-- Customers, distinct ids, churn, revenue and mean position per city.
SELECT city, count(*) AS customers, count(DISTINCT customer_id) AS distinct_ids,
    count(*) FILTER (WHERE customer_status = 'Churned') AS churned,
    count(*) FILTER (WHERE customer_status = 'Churned') / count(*) AS churn_rate,
    coalesce(sum(total_revenue), 0) AS total_revenue, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM telecom_customers GROUP BY city
