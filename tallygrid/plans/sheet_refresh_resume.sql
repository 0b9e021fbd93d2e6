SELECT spreadsheet_id, sheet_name, count(cell_number) AS written_cells, ifnull(sum(cell_number), 0) AS written_total,
       count(becomes.cell_text) AS kept_cells,
       count(*) FILTER (was.cell_text <> '' AND becomes.cell_text IS NULL AND cell_number IS NULL) AS lost_cells
FROM sheet_cells was FULL JOIN {{result_sheet_refresh}} becomes USING (spreadsheet_id, sheet_name, row_no, col_no)
GROUP BY ALL
