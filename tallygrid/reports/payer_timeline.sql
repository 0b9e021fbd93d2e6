WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY day NULLS LAST, locale NULLS FIRST) AS place
  FROM {{user_day_revenue}}
)
SELECT t.userid, t.day, t.locale, t.gross_rev, t.external_rev,
       earlier.day AS previous_gross_pay_day, later.day AS next_gross_pay_day,
       if(earlier.external_rev > 0, earlier.day, NULL) AS previous_external_pay_day,
       if(later.external_rev > 0, later.day, NULL) AS next_external_pay_day
FROM numbered t
LEFT JOIN numbered earlier ON earlier.userid = t.userid AND earlier.place = t.place - 1
LEFT JOIN numbered later ON later.userid = t.userid AND later.place = t.place + 1
