WITH daily AS (SELECT day, region, amount::DECIMAL(30, 10) AS amount FROM {{regional_gross}}), baselines AS (
  SELECT dt, t.region, t.amount AS own, b.amount, median(b.amount) OVER (PARTITION BY dt, t.region) AS middle
  FROM {{report_days}}
  JOIN daily t ON t.day = dt
  JOIN daily b ON b.region IS NOT DISTINCT FROM t.region AND dt - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT dt, region, own::DOUBLE AS gross, middle::DOUBLE AS usual, deviation::DOUBLE AS spread,
       CASE WHEN own - middle > 5 * deviation THEN 'high' WHEN middle - own > 5 * deviation THEN 'low' ELSE 'normal' END AS verdict
FROM (SELECT dt, region, own, middle, median(abs(amount - middle)) AS deviation FROM baselines GROUP BY ALL)
