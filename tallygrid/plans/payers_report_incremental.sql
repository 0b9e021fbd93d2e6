WITH earlier AS (
  WITH store_transaction AS (FROM store_transaction WHERE dateloaded < '2025-05-31'),
       diamond_transactions AS (FROM diamond_transactions WHERE dateloaded < '2025-05-31'),
       diamond_transactions_est AS (FROM diamond_transactions_est WHERE dateloaded < '2025-05-31')
  FROM {{payers_of_all_days}} WHERE dt BETWEEN '2025-02-01' AND '2025-05-30'
)
SELECT r.*, e.dt IS NOT NULL AS was_stored, e.new_payers AS stored_new_payers
FROM (FROM earlier WHERE dt < '2025-03-01' UNION ALL FROM {{payers_report}}) r
LEFT JOIN earlier e ON e.dt = r.dt AND e.region IS NOT DISTINCT FROM r.region
