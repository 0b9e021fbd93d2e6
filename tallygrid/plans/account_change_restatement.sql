WITH latest AS (
  FROM account_changes WHERE userid IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY changed_at DESC, change_id DESC) = 1
), restated AS (
  WITH users_data AS (
    FROM users_data WHERE userid NOT IN (SELECT userid FROM latest)
    UNION ALL BY NAME
    SELECT userid, locale, language, country, terminated, globalspenderrank FROM latest
  )
  FROM {{kpis_of_all_days}} WHERE dt BETWEEN '2025-03-01' AND '2025-06-14'
)
SELECT r.*, s.dt IS NOT NULL AS was_stored, s.metric_value AS stored_value
FROM restated r
LEFT JOIN {{kpis_of_all_days}} s
  ON (s.sql_key, s.dt, s.column_name) = (r.sql_key, r.dt, r.column_name) AND s.region IS NOT DISTINCT FROM r.region
