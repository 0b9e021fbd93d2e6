SELECT transactionid, userid, amountdollars, status, dateloaded AS last_loaded,
       min(dateloaded) OVER checkout AS first_loaded, count(*) OVER checkout AS deliveries
FROM store_transaction
WINDOW checkout AS (PARTITION BY transactionid)
QUALIFY row_number() OVER (
  PARTITION BY transactionid
  ORDER BY dateloaded DESC,
           list_position(['REFUNDED', 'CANCELLED', 'FAILED', 'COMPLETED', 'AUTHORIZED', 'PENDING'], status) NULLS LAST,
           status NULLS LAST, amountdollars DESC NULLS LAST, userid DESC NULLS LAST
) = 1
