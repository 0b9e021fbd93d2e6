-- The grid after serving requests, given `valid_requests` and the `catalog_facts` of the report folders.
WITH settings AS (
  FROM valid_requests
  QUALIFY row_number() OVER (PARTITION BY spreadsheet_id, sheet_name ORDER BY received_at DESC, request_id DESC) = 1
), facts AS (SELECT sql_dir, sql_key, region, column_name, dt, max(metric_value) AS metric_value FROM catalog_facts GROUP BY ALL),
   starts AS (SELECT sql_dir, sql_key, min(dt) AS min_dt FROM facts GROUP BY ALL)
SELECT spreadsheet_id, sheet_name, row_no, col_no, request_id, cell_text, cell_number
FROM {{refreshed_grid}} JOIN settings USING (spreadsheet_id, sheet_name)
