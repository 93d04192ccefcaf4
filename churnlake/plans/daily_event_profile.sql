-- Daily volume, churn share, mean charge and late arrivals of RAW by UTC event date.
WITH p AS (
    SELECT *, max(event_timestamp) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM customer_events_raw
)
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS events,
    count(*) FILTER (WHERE customer_status = 'Churned') AS churned,
    count(*) FILTER (WHERE customer_status = 'Churned') / count(*) AS churn_share,
    avg(monthly_charge::DOUBLE) AS avg_monthly_charge,
    count(*) FILTER (WHERE event_timestamp < prior_max) AS late_arrivals
FROM p WHERE event_timestamp IS NOT NULL GROUP BY 1
