WITH headers AS (
  SELECT *, lag(header_date IGNORE NULLS) OVER (PARTITION BY spreadsheet_id, sheet_name ORDER BY col_no) AS date_before,
         try_cast(regexp_extract(cell_text, '^([0-9]{1,2})/([0-9]{1,2})/', 1) AS INT) AS a,
         try_cast(regexp_extract(cell_text, '^([0-9]{1,2})/([0-9]{1,2})/', 2) AS INT) AS b
  FROM {{sheet_headers}} JOIN sheet_cells USING (spreadsheet_id, sheet_name, row_no, col_no)
)
SELECT spreadsheet_id, sheet_name, count(col_no) AS headers, count(col_no) - count(header_date) AS undated,
       count(header_date) - count(DISTINCT header_date) AS repeated,
       count(header_date) FILTER (a <> b AND a <= 12 AND b <= 12) AS ambiguous,
       count(*) FILTER (header_date < date_before) AS backward,
       106 - count(DISTINCT header_date) FILTER (header_date BETWEEN '2025-03-01' AND '2025-06-14') AS missing_days
FROM (SELECT DISTINCT spreadsheet_id, sheet_name FROM sheet_cells) LEFT JOIN headers USING (spreadsheet_id, sheet_name)
GROUP BY ALL
