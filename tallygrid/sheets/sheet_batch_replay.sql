SELECT * FROM {{result_sheet_refresh}}
