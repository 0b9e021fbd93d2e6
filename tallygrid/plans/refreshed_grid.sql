-- The grid after a refresh. The enclosing query defines `settings`, `facts` and `starts`.
WITH cells AS (
  FROM sheet_cells JOIN settings USING (spreadsheet_id, sheet_name) WHERE cell_text <> ''
), headers AS (
  SELECT spreadsheet_id, sheet_name, col_no, header_date AS dt
  FROM {{header_dates}} JOIN settings USING (spreadsheet_id, sheet_name)
  WHERE row_no = start_row AND col_no <= 702
), layout AS (
  SELECT spreadsheet_id, sheet_name, row_no, sql_dir, start_col, write_anchor,
         max(cell_text) FILTER (col_no = layout_col) AS sql_key,
         ifnull(max(cell_text) FILTER (col_no = layout_col + 1), '') AS region,
         max(cell_text) FILTER (col_no = layout_col + 2) AS column_name
  FROM cells
  GROUP BY ALL
), axes AS (
  SELECT spreadsheet_id, sheet_name, row_no, sql_dir, sql_key, region, column_name, max(col_no) AS last_col,
         ifnull(min(col_no) FILTER (dt = min_dt AND col_no >= start_col), min(write_anchor)) AS first_col
  FROM layout JOIN starts USING (sql_dir, sql_key) JOIN headers USING (spreadsheet_id, sheet_name)
  GROUP BY ALL
), written AS (
  FROM axes JOIN headers USING (spreadsheet_id, sheet_name) JOIN facts USING (sql_dir, sql_key, region, column_name, dt)
  WHERE col_no >= first_col
), cleared AS (
  SELECT spreadsheet_id, sheet_name, row_no, min(col_no) AS low, min(col_no + last_col - first_col) AS high
  FROM written
  GROUP BY ALL
)
SELECT spreadsheet_id, sheet_name, row_no, col_no, cell_text, NULL::DOUBLE AS cell_number
FROM cells LEFT JOIN cleared USING (spreadsheet_id, sheet_name, row_no)
WHERE low IS NULL OR col_no NOT BETWEEN low AND high
UNION ALL
SELECT spreadsheet_id, sheet_name, row_no, col_no, NULL, metric_value FROM written
