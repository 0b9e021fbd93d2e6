SELECT day AS dt, segment, count(*) AS payments, count(DISTINCT userid) AS payers,
       sum(worth)::DOUBLE AS gross, sum(amountdollars)::DOUBLE AS cash
FROM {{account_payments}}
WHERE day BETWEEN '2025-03-01' AND '2025-06-14'
GROUP BY ALL
