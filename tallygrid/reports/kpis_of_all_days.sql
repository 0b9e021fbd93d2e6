-- Both reports without their window, one row per metric.
SELECT 'revenue' AS sql_key, *
FROM (SELECT dt, region, COLUMNS(* EXCLUDE (dt, region))::DOUBLE FROM {{revenue_of_all_days}})
UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN (COLUMNS(* EXCLUDE (dt, region))))
UNION ALL
SELECT 'payers', *
FROM (SELECT dt, region, COLUMNS(* EXCLUDE (dt, region))::DOUBLE FROM {{payers_of_all_days}})
UNPIVOT INCLUDE NULLS (metric_value FOR column_name IN (COLUMNS(* EXCLUDE (dt, region))))
