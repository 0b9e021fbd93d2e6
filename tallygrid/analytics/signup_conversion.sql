SELECT date_trunc('month', signed_up)::DATE AS signup_month, count(*) AS signups, count(wait) AS converted,
       count(*) FILTER (wait <= 1) AS within_1d, count(*) FILTER (wait <= 7) AS within_7d,
       count(*) FILTER (wait <= 30) AS within_30d, median(wait) AS median_wait
FROM (
  SELECT u.userid, signed_up, min(day) - signed_up::DATE AS wait
  FROM (SELECT userid, min(datecreated) AS signed_up FROM users_data WHERE datecreated IS NOT NULL GROUP BY ALL) u
  LEFT JOIN {{purchases}} p ON p.userid = u.userid AND p.datecreated >= signed_up
  GROUP BY u.userid, signed_up
)
GROUP BY ALL
