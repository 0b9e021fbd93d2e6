-- Every sheet with headers from K2, anchor 11 and the layout in H:J.
SELECT DISTINCT spreadsheet_id, sheet_name, '' AS sql_dir, 2 AS start_row, 11 AS start_col, 11 AS write_anchor, 8 AS layout_col
FROM sheet_cells
