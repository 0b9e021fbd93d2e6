SELECT *, lag(transactionid) OVER alike AS previous_transactionid,
       epoch_us(datecreated) - epoch_us(lag(datecreated) OVER alike) AS gap_micros
FROM (SELECT DISTINCT transactionid, userid, productid, amountdollars, datecreated FROM {{purchases}} WHERE productid IS NOT NULL)
WINDOW alike AS (PARTITION BY userid, productid, amountdollars ORDER BY datecreated, transactionid)
QUALIFY previous_transactionid <> transactionid AND gap_micros <= 60000000
