WITH headers AS {{sheet_headers}}, searched AS (
  SELECT spreadsheet_id, sheet_name, sql_key, min_dt,
         min(col_no) FILTER (header_date = min_dt) AS found_col, max(col_no) AS last_col
  FROM (SELECT DISTINCT spreadsheet_id, sheet_name, sql_key FROM {{sheet_layout_rows}})
  JOIN (SELECT sql_key, min(dt) AS min_dt FROM report_rows GROUP BY ALL HAVING count(*) = count(dt)) USING (sql_key)
  LEFT JOIN headers USING (spreadsheet_id, sheet_name)
  GROUP BY ALL
)
SELECT spreadsheet_id, sheet_name, sql_key, min_dt, col_no AS start_col, found_col IS NOT NULL AS matched,
       letters AS start_letters, ifnull(last_col - col_no + 1, 0) AS header_count
FROM searched JOIN {{column_names}} ON col_no = ifnull(found_col, 11)
