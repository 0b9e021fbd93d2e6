WITH names AS {{column_names}}, spans AS (
  SELECT spreadsheet_id, sheet_name, row_no, sql_key, min(col_no) AS start_col, count(*)::INT AS width,
         min(col_no) FILTER (metric_value IS NOT NULL) AS write_col, max(col_no) FILTER (metric_value IS NOT NULL) AS end_col,
         list(metric_value ORDER BY col_no) AS axis_values
  FROM {{aligned_series}}
  GROUP BY ALL
)
SELECT spreadsheet_id, sheet_name, row_no, sql_key, write_col, end_col,
       axis_values[write_col - start_col + 1 : end_col - start_col + 1] AS cell_values, z.col_no AS clear_end_col,
       sheet_name || '!' || a.letters || row_no AS write_range, write_range || ':' || z.letters || row_no AS clear_range
FROM spans JOIN names a ON a.col_no = write_col JOIN names z ON z.col_no = write_col + width - 1
