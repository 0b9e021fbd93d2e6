WITH first_grid AS (
  WITH store_transaction AS (FROM store_transaction WHERE dateloaded < '2025-05-31'),
       diamond_transactions AS (FROM diamond_transactions WHERE dateloaded < '2025-05-31'),
       diamond_transactions_est AS (FROM diamond_transactions_est WHERE dateloaded < '2025-05-31'),
       goodie_transaction AS (FROM goodie_transaction WHERE dateloaded < '2025-05-31'),
       settings AS {{default_settings}},
       facts AS (
         SELECT '' AS sql_dir, * REPLACE (ifnull(metric_value, 0) AS metric_value)
         FROM {{kpis_of_all_days}} WHERE dt BETWEEN '2025-02-01' AND '2025-05-30'
       ),
       starts AS (SELECT sql_dir, sql_key, min(dt) AS min_dt FROM facts GROUP BY ALL)
  FROM {{refreshed_grid}}
), second_grid AS (
  WITH sheet_cells AS (
    SELECT spreadsheet_id, sheet_name, row_no, col_no, ifnull(cell_text, 'a number') AS cell_text FROM first_grid
  )
  FROM {{daily_kpi_sheet_refresh}}
)
SELECT spreadsheet_id, sheet_name, row_no, col_no,
       if(s.cell_number IS NULL, f.cell_text, NULL) AS cell_text,
       ifnull(s.cell_number, f.cell_number) AS cell_number,
       CASE WHEN s.cell_number IS NOT NULL THEN DATE '2025-06-15'
            WHEN f.cell_number IS NOT NULL THEN DATE '2025-05-31' END AS written_on
FROM second_grid s LEFT JOIN first_grid f USING (spreadsheet_id, sheet_name, row_no, col_no)
