SELECT dt, locale AS region, count(DISTINCT userid) FILTER (day = dt) AS payers_1d,
       count(DISTINCT userid) FILTER (day > dt - 7) AS payers_7d, count(DISTINCT userid) AS payers_30d,
       payers_1d / payers_30d AS stickiness
FROM {{report_days}} JOIN {{exact_payer_days}} ON day BETWEEN dt - 29 AND dt
GROUP BY dt, locale
