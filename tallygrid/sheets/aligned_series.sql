WITH axes AS (
  SELECT *, unnest(range(start_col, start_col + header_count))::INT AS col_no
  FROM {{sheet_layout_rows}} JOIN {{sheet_start_columns}} USING (spreadsheet_id, sheet_name, sql_key)
)
SELECT spreadsheet_id, sheet_name, axes.row_no, col_no, sql_key, col_no - start_col AS idx,
       ifnull(normalized, '') AS header, metric_value
FROM axes
LEFT JOIN (SELECT *, header_date AS dt FROM {{sheet_headers}}) USING (spreadsheet_id, sheet_name, col_no)
LEFT JOIN {{report_facts}} USING (sql_key, region, column_name, dt)
