SELECT month, storename, count(*) AS checkouts, count(*) FILTER (strongest IN (2, 4)) AS paid,
       count(*) FILTER (strongest = 1) AS refunded, count(*) FILTER (strongest = 3) AS failed,
       count(*) FILTER (strongest = 5) AS unsettled,
       (paid + refunded) / nullif(paid + refunded + failed, 0) AS approval_rate,
       refunded / nullif(paid + refunded, 0) AS refund_rate
FROM (
  SELECT date_trunc('month', datecreated)::DATE AS month, storename, transactionid,
         min(CASE status WHEN 'REFUNDED' THEN 1 WHEN 'COMPLETED' THEN 2 WHEN 'FAILED' THEN 3 WHEN 'CANCELLED' THEN 3
                         WHEN 'AUTHORIZED' THEN 4 ELSE 5 END) AS strongest
  FROM store_transaction
  GROUP BY ALL
)
GROUP BY month, storename
