SELECT dt, region, (sum(amount) FILTER (day = dt))::DOUBLE AS gross, (sum(amount) FILTER (day = dt - 7))::DOUBLE AS week_ago,
       gross / nullif(week_ago, 0) AS week_ratio, (sum(amount) FILTER (day > dt - 7))::DOUBLE / 7 AS avg_7d,
       (sum(amount) FILTER (month(day) = month(dt)))::DOUBLE AS month_to_date,
       (sum(amount) FILTER (month(day) = month(dt) - 1 AND day(day) <= day(dt)))::DOUBLE AS previous_month_to_date
FROM {{report_days}} JOIN {{regional_gross}} ON day <= dt
GROUP BY dt, region
