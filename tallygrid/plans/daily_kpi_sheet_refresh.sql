WITH settings AS {{default_settings}},
     facts AS (SELECT '' AS sql_dir, * FROM {{kpi_long_facts}}),
     starts AS (SELECT sql_dir, sql_key, min(dt) AS min_dt FROM facts GROUP BY ALL)
SELECT * FROM {{refreshed_grid}}
