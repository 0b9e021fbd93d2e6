WITH split AS (
  SELECT DISTINCT *, string_split(range_text, '!')[-1] AS area, left(range_text, -length(area) - 1) AS raw_name
  FROM sheet_ranges
  WHERE spreadsheet_id IS NOT NULL
), cornered AS (
  SELECT *, upper(string_split(area, ':')[1]) AS top_left, upper(string_split(area, ':')[-1]) AS bottom_right,
         if(raw_name LIKE '''%''', replace(raw_name[2:-2], '''''', ''''), raw_name) AS sheet_name
  FROM split
  WHERE regexp_full_match(area, '[A-Za-z]{1,3}[0-9]{1,7}(:[A-Za-z]{1,3}[0-9]{1,7})?|[A-Za-z]{1,3}:[A-Za-z]{1,3}')
), fetches AS (
  SELECT fetch_id, spreadsheet_id, sheet_name, cell_values, low.col_no AS first_col, high.col_no AS last_col,
         ifnull(try_cast(regexp_extract(top_left, '[0-9]+') AS INT), 1) AS first_row,
         ifnull(try_cast(regexp_extract(bottom_right, '[0-9]+') AS INT), 2147483647) AS last_row
  FROM cornered
  JOIN {{column_names}} low ON low.letters = regexp_extract(top_left, '[A-Z]+')
  JOIN {{column_names}} high ON high.letters = regexp_extract(bottom_right, '[A-Z]+')
  WHERE sheet_name <> '' AND first_row BETWEEN 1 AND last_row AND first_col <= last_col
), listed_rows AS (
  SELECT *, unnest(cell_values) AS texts, (first_row + generate_subscripts(cell_values, 1) - 1)::INT AS row_no FROM fetches
), listed AS (
  SELECT spreadsheet_id, sheet_name, row_no, (first_col + generate_subscripts(texts, 1) - 1)::INT AS col_no,
         unnest(texts) AS cell_text, fetch_id
  FROM listed_rows
)
FROM (FROM listed QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY spreadsheet_id, sheet_name, row_no, col_no)) c
WHERE cell_text <> '' AND NOT EXISTS (
  FROM fetches f
  WHERE f.spreadsheet_id = c.spreadsheet_id AND f.sheet_name = c.sheet_name AND f.fetch_id > c.fetch_id
    AND c.row_no BETWEEN first_row AND last_row AND c.col_no BETWEEN first_col AND last_col
)
