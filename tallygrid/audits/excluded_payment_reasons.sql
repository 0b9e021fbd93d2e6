SELECT month, reason, count(*) AS row_count, ifnull(sum(amountdollars), 0)::DOUBLE AS dollars, count(DISTINCT userid) AS buyers
FROM (
  SELECT *, date_trunc('month', datecreated)::DATE AS month,
         CASE WHEN (amountdollars > 0 OR starts_with(exttransactionid, 'diamond')) IS NOT TRUE THEN 'no_value'
              WHEN status IS NULL OR status NOT IN ('COMPLETED', 'AUTHORIZED') THEN 'unpaid'
              WHEN (userid IN (SELECT userid FROM users_data)) IS NOT TRUE THEN 'unknown_user'
              WHEN (userid IN (SELECT userid FROM users_data WHERE terminated = 0)) IS NOT TRUE THEN 'closed_user'
              WHEN datecreated IS NULL THEN 'undated'
              ELSE 'counted' END AS reason
  FROM store_transaction
)
GROUP BY ALL
