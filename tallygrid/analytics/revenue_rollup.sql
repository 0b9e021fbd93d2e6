SELECT grouping(month, storename, txn_type)::INT AS rolled_up, month, storename, txn_type, count(*) AS payments,
       count(DISTINCT userid) AS payers, sum(worth)::DOUBLE AS gross, gross / nullif(payers, 0) AS gross_per_payer
FROM (
  SELECT *, date_trunc('month', datecreated)::DATE AS month, if(amountdollars = 0, 'internal', 'external') AS txn_type
  FROM {{exact_payments}}
  WHERE status IN ('COMPLETED', 'AUTHORIZED')
)
GROUP BY CUBE (month, storename, txn_type)
HAVING count(*) > 0
