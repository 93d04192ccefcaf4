-- Stored churn probabilities over ten bands, empty bands included.
WITH s AS (
    SELECT least(floor(churn_probability_class_1 * 10), 9)::INTEGER AS band, churn_probability_class_1 AS p, churn_prediction
    FROM scored_events WHERE churn_probability_class_1 IS NOT NULL AND NOT isnan(churn_probability_class_1)
), b AS (SELECT range::INTEGER AS band FROM range(10)),
a AS (
    SELECT band, count(*) AS events, count(*) FILTER (WHERE churn_prediction = 1) AS predicted_churners, avg(p) AS mean_probability
    FROM s GROUP BY band
)
SELECT b.band, coalesce(a.events, 0) AS events, coalesce(a.predicted_churners, 0) AS predicted_churners,
    a.mean_probability, coalesce(a.events, 0) / (SELECT count(*) FROM s) AS share
FROM b LEFT JOIN a ON a.band = b.band
