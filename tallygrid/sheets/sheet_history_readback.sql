SELECT spreadsheet_id, sheet_name, c.row_no, col_no, sql_key, region, column_name, header_date AS dt,
       CASE WHEN regexp_full_match(cell_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(cell_text AS DOUBLE)) THEN try_cast(cell_text AS DOUBLE) END AS metric_value
FROM sheet_cells c
JOIN {{sheet_layout_rows}} USING (spreadsheet_id, sheet_name, row_no)
JOIN {{sheet_headers}} USING (spreadsheet_id, sheet_name, col_no)
WHERE cell_text <> '' AND c.row_no <> 2 AND header_date IS NOT NULL
