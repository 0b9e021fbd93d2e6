WITH truncated AS (
  WITH diamond_transactions AS (SELECT * REPLACE (totaldiamonds - totaldiamonds % 10000 AS totaldiamonds) FROM diamond_transactions),
       diamond_transactions_est AS (SELECT * REPLACE (totaldiamonds - totaldiamonds % 10000 AS totaldiamonds) FROM diamond_transactions_est)
  FROM {{revenue_report}}
)
SELECT r.dt, r.region, r.total_gross, t.total_gross AS truncated_gross, round(r.total_gross - t.total_gross, 8) AS lost_dollars
FROM {{revenue_report}} r JOIN truncated t ON t.dt = r.dt AND t.region IS NOT DISTINCT FROM r.region
