WITH records AS (
  SELECT 'store_transaction' AS table_name, to_json(t) AS record FROM store_transaction t
  UNION ALL SELECT 'diamond_transactions', to_json(t) FROM diamond_transactions t
  UNION ALL SELECT 'diamond_transactions_est', to_json(t) FROM diamond_transactions_est t
  UNION ALL SELECT 'goodie_transaction', to_json(t) FROM goodie_transaction t
  UNION ALL SELECT 'users_data', to_json(t) FROM users_data t
), frequencies AS (
  SELECT table_name, entry.key AS column_name, entry.value, count(*) AS n
  FROM (SELECT table_name, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS entry FROM records)
  GROUP BY ALL
), declared AS (
  SELECT 'store_transaction' AS table_name, column_name FROM (DESCRIBE store_transaction)
  UNION ALL SELECT 'diamond_transactions', column_name FROM (DESCRIBE diamond_transactions)
  UNION ALL SELECT 'diamond_transactions_est', column_name FROM (DESCRIBE diamond_transactions_est)
  UNION ALL SELECT 'goodie_transaction', column_name FROM (DESCRIBE goodie_transaction)
  UNION ALL SELECT 'users_data', column_name FROM (DESCRIBE users_data)
), sizes AS (
  SELECT table_name, count(*) AS all_rows, count(DISTINCT record) AS distinct_rows FROM records GROUP BY ALL
)
SELECT table_name, column_name, ifnull(all_rows, 0) AS row_count, ifnull(all_rows - distinct_rows, 0) AS repeated_rows,
       ifnull(max(n) FILTER (value IS NULL), 0) AS null_count, count(value) AS distinct_count,
       ifnull(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN sizes USING (table_name) LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
