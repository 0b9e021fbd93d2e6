SELECT day AS dt, locale AS region, count(*) AS payers, count(*) FILTER (wait <= 7) AS retained,
       count(*) FILTER (wait > 7) AS returned_later, count(*) FILTER (wait IS NULL) AS not_returned,
       ifnull(sum(gross_rev::DECIMAL(30, 8)) FILTER (wait IS NULL OR wait > 7), 0)::DOUBLE AS lapsed_gross
FROM (SELECT *, if(next_gross_pay_day < '2025-06-15', next_gross_pay_day - day, NULL) AS wait FROM {{payer_timeline}})
WHERE day BETWEEN '2025-03-01' AND '2025-06-07'
GROUP BY ALL
