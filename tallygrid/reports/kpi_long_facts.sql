SELECT sql_key, dt, region, column_name, ifnull(metric_value, 0) AS metric_value
FROM {{kpis_of_all_days}}
WHERE dt BETWEEN '2025-03-01' AND '2025-06-14'
