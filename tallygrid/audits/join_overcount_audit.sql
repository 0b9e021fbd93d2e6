SELECT day AS dt, count(*) AS purchases, count(*) FILTER (d * u > 1) AS multiplied, sum(a)::DOUBLE AS cash,
       sum(a * (d - 1))::DOUBLE AS diamond_excess, sum(a * d * (u - 1))::DOUBLE AS account_excess,
       sum(a * d * u)::DOUBLE AS reported_cash
FROM (
  SELECT day, amountdollars AS a,
         (SELECT greatest(count(*), 1) FROM diamond_transactions b
          WHERE b.exttransactionid = p.exttransactionid AND b.status IN ('COMPLETED', 'AUTHORIZED')) AS d,
         (SELECT count(*) FROM users_data account WHERE account.userid = p.userid AND terminated = 0) AS u
  FROM {{purchases}} p
)
WHERE u > 0
GROUP BY ALL
