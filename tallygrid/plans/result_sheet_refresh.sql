WITH settings AS {{default_settings}},
     facts AS (SELECT '' AS sql_dir, * FROM {{report_facts}}),
     starts AS (SELECT '' AS sql_dir, sql_key, min(dt) AS min_dt FROM report_rows GROUP BY sql_key)
SELECT * FROM {{refreshed_grid}}
