-- Area under the ROC curve of stored probabilities against RAW status, ties as one half.
WITH j AS (
    SELECT s.churn_probability_class_1 AS p, CASE WHEN r.customer_status = 'Churned' THEN 1 ELSE 0 END AS y
    FROM scored_events s JOIN customer_events_raw r ON s.event_id = r.event_id
    WHERE s.churn_probability_class_1 IS NOT NULL AND NOT isnan(s.churn_probability_class_1)
), c AS (
    SELECT count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives FROM j
), pairs AS (
    SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS w
    FROM j a JOIN j b ON a.y = 1 AND b.y = 0
)
SELECT positives, negatives,
    CASE WHEN positives > 0 AND negatives > 0 THEN w / (positives * negatives) END AS auc
FROM c CROSS JOIN pairs
