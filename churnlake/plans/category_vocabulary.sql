-- Distinct values of the four category columns with code-point positions, NULL last.
WITH s AS (
    SELECT 'offer' AS column_name, offer AS value FROM customer_events_raw
    UNION ALL SELECT 'contract', contract FROM customer_events_raw
    UNION ALL SELECT 'internet_type', internet_type FROM customer_events_raw
    UNION ALL SELECT 'payment_method', payment_method FROM customer_events_raw
), c AS (
    SELECT column_name, value, count(*) AS rows FROM s GROUP BY ALL
)
SELECT column_name, value,
    (row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary" NULLS LAST) - 1)::INTEGER AS position,
    rows
FROM c
