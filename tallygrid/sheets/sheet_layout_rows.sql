SELECT spreadsheet_id, sheet_name, row_no, h.cell_text AS sql_key, ifnull(i.cell_text, '') AS region, j.cell_text AS column_name
FROM (FROM sheet_cells WHERE col_no = 8 AND cell_text <> '') h
JOIN (FROM sheet_cells WHERE col_no = 10 AND cell_text <> '') j USING (spreadsheet_id, sheet_name, row_no)
LEFT JOIN (FROM sheet_cells WHERE col_no = 9) i USING (spreadsheet_id, sheet_name, row_no)
