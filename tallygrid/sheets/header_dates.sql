WITH shaped AS (
  SELECT *,
         regexp_full_match(cell_text, '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') AS year_first,
         regexp_full_match(cell_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AS year_last,
         regexp_full_match(cell_text, '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日') AS chinese,
         [try_cast(part AS INT) FOR part IN regexp_extract_all(cell_text, '[0-9]+')] AS n
  FROM sheet_cells
  WHERE cell_text <> ''
), readings AS (
  SELECT *, printf('%04d-%02d-%02d', n[1], n[2], n[3]) AS ymd, printf('%04d-%02d-%02d', n[3], n[1], n[2]) AS mdy,
         printf('%04d-%02d-%02d', n[3], n[2], n[1]) AS dmy
  FROM shaped
)
SELECT spreadsheet_id, sheet_name, row_no, col_no,
       CASE WHEN year_first OR chinese AND try_cast(ymd AS DATE) IS NOT NULL THEN ymd
            WHEN year_last AND try_cast(mdy AS DATE) IS NULL AND try_cast(dmy AS DATE) IS NOT NULL THEN dmy
            WHEN year_last THEN mdy
            ELSE cell_text END AS normalized,
       if(regexp_full_match(normalized, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(normalized AS DATE), NULL) AS header_date
FROM readings
