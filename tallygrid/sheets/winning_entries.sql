-- The last entry per report, region, metric and day, as a number.
SELECT sql_key, region, entry.metric AS column_name, dt::DATE AS dt, result_id,
       CASE WHEN regexp_full_match(entry.raw_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(entry.raw_text AS DOUBLE)) THEN try_cast(entry.raw_text AS DOUBLE)
            ELSE 0 END AS metric_value
FROM (SELECT *, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS entry_no FROM report_rows) r
WHERE entry.metric IS NOT NULL AND region IS NOT NULL AND r.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sql_key, region, entry.metric, r.dt::DATE ORDER BY result_id DESC, entry_no DESC) = 1
