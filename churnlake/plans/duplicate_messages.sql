-- Topic keys captured more than once, and whether all copies agree.
WITH v AS (
    SELECT topic, "partition", "offset", value, published_at, count(*) AS n FROM event_messages GROUP BY ALL
)
SELECT topic, "partition", "offset", sum(n)::BIGINT AS copies, count(*) = 1 AS same_value
FROM v GROUP BY ALL HAVING sum(n) > 1
