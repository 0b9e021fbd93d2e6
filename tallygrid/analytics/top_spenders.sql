SELECT month, region, (row_number() OVER (PARTITION BY month, region ORDER BY spend DESC, userid))::INT AS place, userid,
       spend::DOUBLE AS gross, spend::DOUBLE / (sum(spend) OVER (PARTITION BY month, region))::DOUBLE AS share
FROM (
  SELECT date_trunc('month', day)::DATE AS month, locale AS region, userid, sum(gross_rev) AS spend
  FROM {{exact_payer_days}}
  GROUP BY ALL
)
WHERE month IS NOT NULL AND spend > 0
QUALIFY place <= 10
