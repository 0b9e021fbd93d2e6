WITH spends AS (SELECT userid, month, sum(amountdollars) AS spend FROM {{purchases}} GROUP BY ALL),
     months AS (SELECT unnest(generate_series(min(month), DATE '2025-05-01', INTERVAL 1 MONTH))::DATE AS month FROM spends)
SELECT month, sum(now)::DOUBLE AS dollars,
       sum(if(month = first_month, now, 0))::DOUBLE AS new_dollars,
       sum(if(month <> first_month AND was = 0, now, 0))::DOUBLE AS returned_dollars,
       sum(if(was > 0 AND now > was, now - was, 0))::DOUBLE AS expansion,
       sum(if(now > 0 AND now < was, was - now, 0))::DOUBLE AS contraction,
       sum(if(now = 0, was, 0))::DOUBLE AS lost_dollars
FROM (
  SELECT month, first_month, ifnull(spend, 0) AS now, ifnull(lag(spend) OVER (PARTITION BY userid ORDER BY month), 0) AS was
  FROM (SELECT userid, min(month) AS first_month FROM spends GROUP BY ALL) CROSS JOIN months LEFT JOIN spends USING (userid, month)
)
GROUP BY ALL
