-- Observed churn rate against stored probability per tenth of probability.
WITH j AS (
    SELECT s.churn_probability_class_1 AS p, r.customer_status = 'Churned' AS churned
    FROM scored_events s JOIN customer_events_raw r ON s.event_id = r.event_id
    WHERE s.churn_probability_class_1 IS NOT NULL AND NOT isnan(s.churn_probability_class_1)
)
SELECT least(floor(p * 10), 9)::INTEGER AS band, count(*) AS events, avg(p) AS mean_probability,
    avg(CASE WHEN churned THEN 1.0 ELSE 0.0 END) AS observed_rate,
    avg(CASE WHEN churned THEN 1.0 ELSE 0.0 END) - avg(p) AS gap
FROM j GROUP BY 1
