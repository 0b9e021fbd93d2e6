WITH moves AS (
  SELECT DISTINCT transactionid, ifnull(touserid, userid) AS account, datecreated, amountbars AS credit, 0 AS debit
  FROM store_transaction
  WHERE status IN ('COMPLETED', 'AUTHORIZED')
  UNION ALL
  SELECT DISTINCT transactionid, fromuserid, datecreated, 0, amountbars FROM goodie_transaction
), days AS (
  SELECT account AS userid, datecreated::DATE AS day, sum(credit)::BIGINT AS bars_in, sum(debit)::BIGINT AS bars_out
  FROM moves
  WHERE account IS NOT NULL AND datecreated IS NOT NULL AND credit + debit IS NOT NULL
  GROUP BY ALL
)
SELECT *, min(balance) OVER (PARTITION BY userid ORDER BY day) AS lowest_balance
FROM (SELECT *, (sum(bars_in - bars_out) OVER (PARTITION BY userid ORDER BY day))::BIGINT AS balance FROM days)
