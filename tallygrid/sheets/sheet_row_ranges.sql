WITH widths AS (
  SELECT spreadsheet_id, sheet_name, row_no, max(col_no) AS last_col, count(*)::INT AS filled_cells
  FROM sheet_cells
  WHERE cell_text <> '' AND col_no BETWEEN 1 AND 702
  GROUP BY ALL
)
SELECT spreadsheet_id, sheet_name, row_no, last_col, list(ifnull(cell_text, '') ORDER BY dense.col_no) AS cells, filled_cells,
       sheet_name || '!A' || row_no || ':' || letters || row_no AS range_text
FROM (SELECT *, unnest(range(1, last_col + 1)) AS col_no FROM widths) dense
LEFT JOIN sheet_cells USING (spreadsheet_id, sheet_name, row_no, col_no)
JOIN {{column_names}} names ON names.col_no = last_col
GROUP BY ALL
