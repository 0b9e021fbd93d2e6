WITH facts AS {{report_facts}}, planned AS {{sheet_write_plan}}, audited AS (
  SELECT *,
         CASE WHEN sql_key NOT IN (SELECT sql_key FROM report_rows) THEN 'absent_report'
              WHEN sql_key IN (SELECT sql_key FROM report_rows WHERE dt IS NULL) THEN 'rejected_report'
              WHEN (sql_key, region) NOT IN (SELECT (sql_key, region) FROM facts) THEN 'unknown_region'
              WHEN (sql_key, region, column_name) NOT IN (SELECT (sql_key, region, column_name) FROM facts) THEN 'unknown_column'
              WHEN (spreadsheet_id, sheet_name, row_no) NOT IN (SELECT (spreadsheet_id, sheet_name, row_no) FROM planned) THEN 'no_dates'
              ELSE 'ok' END AS verdict,
         min(row_no) OVER (PARTITION BY spreadsheet_id, sheet_name, sql_key, region, column_name) AS first_row_no
  FROM {{sheet_layout_rows}}
)
SELECT spreadsheet_id, sheet_name, row_no, sql_key, verdict,
       count(*) FILTER (verdict <> 'ok' AND col_no >= 11 AND cell_text <> '') AS stale_cells, first_row_no
FROM audited JOIN sheet_cells USING (spreadsheet_id, sheet_name, row_no)
GROUP BY ALL
