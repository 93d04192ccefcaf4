-- Customer ids on more than one row, with distinct row versions and tenure range.
WITH v AS (SELECT *, count(*) AS n FROM telecom_customers GROUP BY ALL)
SELECT customer_id, sum(n)::BIGINT AS rows, count(*) AS versions, min(tenure_in_months) AS min_tenure, max(tenure_in_months) AS max_tenure
FROM v GROUP BY customer_id HAVING sum(n) > 1
