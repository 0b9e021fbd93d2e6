SELECT sql_key, dt, region, column_name, date_trunc('month', dt)::DATE AS month, metric_value
FROM {{kpis_of_all_days}}
WHERE dt < '2025-06-15'
