SELECT exttransactionid, ifnull(s.n, 0) AS store_rows, ifnull(b.n, 0) AS diamond_rows,
       ifnull(dollars, 0)::DOUBLE AS diamond_dollars,
       CASE WHEN s.n IS NULL THEN 'no_checkout' WHEN b.n IS NULL THEN 'no_booking'
            WHEN s.n = 1 AND b.n = 1 THEN 'matched' ELSE 'multiple' END AS verdict
FROM (SELECT exttransactionid, count(*) AS n FROM store_transaction WHERE status IN ('COMPLETED', 'AUTHORIZED') GROUP BY ALL) s
FULL JOIN (
  SELECT exttransactionid, count(*) AS n, sum(totaldiamonds::DECIMAL(30, 4) * -0.0001) AS dollars
  FROM diamond_transactions
  WHERE status IN ('COMPLETED', 'AUTHORIZED') AND exttransactionid IS NOT NULL
  GROUP BY ALL
) b USING (exttransactionid)
WHERE b.n > 0 OR starts_with(exttransactionid, 'diamond')
