-- The payment ledger with exact worths.
SELECT s.amountdollars::DECIMAL(38, 8) - ifnull(b.totaldiamonds, 0)::DECIMAL(30, 4) * 0.0001 AS worth,
       s.* EXCLUDE (transactionid, exttransactionid, dateloaded), 'non_diamond_sub' AS diamond_sub_flag
FROM store_transaction s
LEFT JOIN (FROM diamond_transactions WHERE status IN ('COMPLETED', 'AUTHORIZED')) b USING (exttransactionid)
WHERE s.amountdollars > 0 OR starts_with(s.exttransactionid, 'diamond')
UNION ALL
SELECT totaldiamonds::DECIMAL(30, 4) * -0.0001, userid, 0, 'WEB', 0, datecreated, status, -1, 0, 'diamond_sub'
FROM diamond_transactions_est
WHERE type = 'BUY_GIFT_SUBSCRIPTION'
