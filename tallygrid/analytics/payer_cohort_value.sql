WITH bought AS (SELECT *, min(month) OVER (PARTITION BY userid) AS cohort FROM {{purchases}} WHERE day < '2025-06-15')
SELECT cohort, months_since::INT AS months_since, count(DISTINCT userid) AS cohort_size,
       count(DISTINCT userid) FILTER (age = months_since) AS active_payers,
       ifnull(sum(amountdollars) FILTER (age = months_since), 0)::DOUBLE AS dollars,
       active_payers / cohort_size AS retention,
       (sum(amountdollars) FILTER (age <= months_since))::DOUBLE / cohort_size AS value_per_payer
FROM (
  SELECT *, date_diff('month', cohort, month) AS age, unnest(range(date_diff('month', cohort, DATE '2025-07-01'))) AS months_since
  FROM bought
)
GROUP BY cohort, months_since
