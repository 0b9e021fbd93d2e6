SELECT spreadsheet_id, sheet_name, sql_key, count(*) AS rows_matched, count(write_col) AS rows_written,
       ifnull(sum(list_count(cell_values)), 0)::BIGINT AS cells_written,
       ifnull(sum(clear_end_col - write_col + 1), 0)::BIGINT AS cells_cleared,
       CASE WHEN rejected THEN 'rejected' WHEN headers IS NULL THEN 'no_headers'
            WHEN count(write_col) = 0 THEN 'no_data' ELSE 'written' END AS outcome
FROM {{sheet_layout_rows}}
JOIN (SELECT sql_key, count(dt) < count(*) AS rejected FROM report_rows GROUP BY ALL) USING (sql_key)
LEFT JOIN (SELECT spreadsheet_id, sheet_name, count(*) AS headers FROM {{sheet_headers}} GROUP BY ALL) USING (spreadsheet_id, sheet_name)
LEFT JOIN {{sheet_write_plan}} USING (spreadsheet_id, sheet_name, row_no, sql_key)
GROUP BY spreadsheet_id, sheet_name, sql_key, rejected, headers
