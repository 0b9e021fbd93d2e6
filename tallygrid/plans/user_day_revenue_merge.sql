WITH earlier AS (
  WITH store_transaction AS (FROM store_transaction WHERE dateloaded < '2025-06-01'),
       diamond_transactions AS (FROM diamond_transactions WHERE dateloaded < '2025-06-01'),
       diamond_transactions_est AS (FROM diamond_transactions_est WHERE dateloaded < '2025-06-01')
  FROM {{user_day_revenue}}
)
SELECT r.*,
       CASE WHEN e.userid IS NULL THEN 'inserted'
            WHEN e.gross_rev IS DISTINCT FROM r.gross_rev OR e.external_rev IS DISTINCT FROM r.external_rev THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM {{user_day_revenue}} r
LEFT JOIN earlier e ON e.userid = r.userid AND e.day IS NOT DISTINCT FROM r.day AND e.locale IS NOT DISTINCT FROM r.locale
