SELECT spreadsheet_id, sheet_name, sql_key, list(clear_range ORDER BY row_no) AS clear_ranges,
       list(write_range ORDER BY row_no) AS write_ranges, sum(list_count(cell_values))::BIGINT AS number_cells,
       sum(len(cell_values) - list_count(cell_values))::BIGINT AS blank_cells, 'USER_ENTERED' AS input_option
FROM {{sheet_write_plan}}
GROUP BY spreadsheet_id, sheet_name, sql_key
