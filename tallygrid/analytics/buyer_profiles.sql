-- Recency, frequency and exact spend of every buyer.
SELECT userid, (DATE '2025-06-15' - max(day))::INT AS recency_days, count(DISTINCT day) AS pay_days, sum(amountdollars) AS spend
FROM {{purchases}}
WHERE day < '2025-06-15'
GROUP BY userid
