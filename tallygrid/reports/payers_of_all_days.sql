-- The payers report without its window.
SELECT day AS dt, locale AS region,
       count(*) FILTER (days_away > 7) AS reactivated_payers,
       count(*) FILTER (days_away <= 7) AS continuing_payers,
       count(*) FILTER (days_away IS NULL) AS new_payers,
       count(DISTINCT userid) AS payers,
       (sum(gross_rev) FILTER (days_away > 7))::DOUBLE AS reactivated_payers_gross,
       (sum(gross_rev) FILTER (days_away <= 7))::DOUBLE AS continuing_payers_gross,
       (sum(gross_rev) FILTER (days_away IS NULL))::DOUBLE AS new_payers_gross,
       sum(gross_rev)::DOUBLE AS payers_gross
FROM (
  SELECT *, day - lag(day) OVER (PARTITION BY userid ORDER BY day, locale NULLS FIRST) AS days_away
  FROM {{exact_payer_days}}
  WHERE day IS NOT NULL
)
GROUP BY ALL
