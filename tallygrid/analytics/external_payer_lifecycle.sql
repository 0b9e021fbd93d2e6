WITH pay_days AS (SELECT userid, day, bool_or(external_rev > 0) AS cash FROM {{exact_payer_days}} GROUP BY ALL)
SELECT day AS dt, count(*) FILTER (days_away IS NULL) AS new_payers, count(*) FILTER (days_away <= 7) AS continuing_payers,
       count(*) FILTER (days_away > 7) AS reactivated_payers, count(*) AS cash_payers,
       count(*) FILTER (days_away IS NULL AND earlier_days > 0) AS converted_payers
FROM (
  SELECT t.userid, t.day, t.day - max(e.day) FILTER (e.cash) AS days_away, count(e.day) AS earlier_days
  FROM pay_days t LEFT JOIN pay_days e ON e.userid = t.userid AND e.day < t.day
  WHERE t.cash AND t.day BETWEEN '2025-03-01' AND '2025-06-14'
  GROUP BY t.userid, t.day
)
GROUP BY ALL
