-- Class probabilities as percentages with two decimals, halves even.
SELECT event_id,
    round_even(churn_probability_class_0 * 100 * 100, 0) / 100 AS churn_probability_class_0,
    round_even(churn_probability_class_1 * 100 * 100, 0) / 100 AS churn_probability_class_1,
    round_even(churn_probability_class_1 * 100 * 100, 0) / 100 AS churn_probability
FROM scored_events
