-- z-scores with the mean and sample deviation of each column's non-NULL values.
WITH m AS (
    SELECT avg(age) AS ma, stddev_samp(age) AS sa,
           avg(tenure_in_months) AS mt, stddev_samp(tenure_in_months) AS st,
           avg(monthly_charge::DOUBLE) AS mc, stddev_samp(monthly_charge::DOUBLE) AS sc
    FROM customer_events_raw
)
SELECT event_id,
    CASE WHEN age IS NULL THEN NULL WHEN sa > 0 THEN (age - ma) / sa ELSE 0 END AS age_z,
    CASE WHEN tenure_in_months IS NULL THEN NULL WHEN st > 0 THEN (tenure_in_months - mt) / st ELSE 0 END AS tenure_in_months_z,
    CASE WHEN monthly_charge IS NULL THEN NULL WHEN sc > 0 THEN (monthly_charge::DOUBLE - mc) / sc ELSE 0 END AS monthly_charge_z
FROM customer_events_raw CROSS JOIN m
