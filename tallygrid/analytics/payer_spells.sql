WITH days AS (
  SELECT userid, day, sum(amountdollars) AS dollars, day - lag(day) OVER (PARTITION BY userid ORDER BY day) AS pause
  FROM {{purchases}}
  GROUP BY userid, day
)
SELECT userid, spell_no, min(day) AS first_day, max(day) AS last_day, count(*) AS pay_days, sum(dollars)::DOUBLE AS dollars,
       (min(day) - lag(max(day)) OVER (PARTITION BY userid ORDER BY spell_no))::INT AS days_away
FROM (SELECT *, (sum(if(pause <= 7, 0, 1)) OVER (PARTITION BY userid ORDER BY day))::INT AS spell_no FROM days)
GROUP BY userid, spell_no
