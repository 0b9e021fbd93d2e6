SELECT table_name, days_late, count(*) AS transactions,
       sum(count(*)) OVER (PARTITION BY table_name ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY table_name) AS share_arrived
FROM (
  SELECT table_name, greatest(min(dateloaded)::DATE - min(datecreated)::DATE, 0)::INT AS days_late
  FROM (
    SELECT 'store_transaction' AS table_name, transactionid, datecreated, dateloaded FROM store_transaction
    UNION ALL SELECT 'diamond_transactions', transactionid, datecreated, dateloaded FROM diamond_transactions
    UNION ALL SELECT 'diamond_transactions_est', transactionid, datecreated, dateloaded FROM diamond_transactions_est
    UNION ALL SELECT 'goodie_transaction', transactionid, datecreated, dateloaded FROM goodie_transaction
  )
  WHERE datecreated IS NOT NULL
  GROUP BY table_name, transactionid
)
GROUP BY table_name, days_late
