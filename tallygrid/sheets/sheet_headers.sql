-- The headers of sheets with the default settings.
SELECT * FROM {{header_dates}} WHERE row_no = 2 AND col_no BETWEEN 11 AND 702
