SELECT month, n AS payers, whole::DOUBLE AS dollars,
       (sum(spend) FILTER (place <= (n + 99) // 100))::DOUBLE / whole::DOUBLE AS top_1pct_share,
       (sum(spend) FILTER (place <= (n + 9) // 10))::DOUBLE / whole::DOUBLE AS top_10pct_share,
       min(place) FILTER (running * 2 >= whole) AS payers_for_half,
       sum(spend * (n + 1 - 2 * place))::DOUBLE / (n * whole)::DOUBLE AS gini
FROM (
  SELECT *, count(*) OVER (PARTITION BY month) AS n, sum(spend) OVER (PARTITION BY month) AS whole,
         row_number() OVER biggest_first AS place, sum(spend) OVER biggest_first AS running
  FROM (SELECT month, userid, sum(amountdollars) AS spend FROM {{purchases}} GROUP BY ALL)
  WINDOW biggest_first AS (PARTITION BY month ORDER BY spend DESC, userid)
)
GROUP BY month, n, whole
