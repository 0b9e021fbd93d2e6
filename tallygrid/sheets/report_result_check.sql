SELECT sql_key, count(*) AS result_rows, count(*) - count(dt) AS null_dt_rows, count(*) - count(region) AS null_region_rows,
       count(*) FILTER (dt <> dt::DATE) AS timed_rows,
       count(place) - count(DISTINCT place) AS restated_rows,
       list_sort(list_distinct(flatten(list([entry.metric FOR entry IN ifnull(metrics, [])])))) AS column_names,
       min(dt) AS min_dt, count(*) = count(dt) AS accepted
FROM (SELECT *, dt::DATE || region AS place FROM report_rows)
GROUP BY sql_key
