SELECT * EXCLUDE (result_id) FROM {{winning_entries}} WHERE sql_key NOT IN (SELECT sql_key FROM report_rows WHERE dt IS NULL)
