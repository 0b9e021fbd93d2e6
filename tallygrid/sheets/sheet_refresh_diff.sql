SELECT spreadsheet_id, sheet_name, row_no, col_no,
       CASE WHEN was.cell_text IS NULL THEN 'filled' WHEN cell_number IS NULL THEN 'erased' ELSE 'overwritten' END AS effect,
       was.cell_text AS old_text, cell_number AS new_number, col_no > last_col AS beyond_headers
FROM (FROM sheet_cells WHERE cell_text <> '') was
FULL JOIN {{result_sheet_refresh}} becomes USING (spreadsheet_id, sheet_name, row_no, col_no)
JOIN (SELECT spreadsheet_id, sheet_name, max(col_no) AS last_col FROM {{sheet_headers}} GROUP BY ALL) USING (spreadsheet_id, sheet_name)
WHERE becomes.cell_text IS NULL
