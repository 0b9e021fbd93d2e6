SELECT r.dt, r.region, total_gross, payers_gross, ifnull(authorized, 0)::DOUBLE AS authorized_gift_dollars,
       external_payers + interanl_payers AS typed_payers, distinct_payers, ifnull(payers, 0) AS payers
FROM {{revenue_report}} r
LEFT JOIN {{payers_report}} p ON p.dt = r.dt AND p.region IS NOT DISTINCT FROM r.region
JOIN (
  SELECT day, locale, count(DISTINCT userid) AS distinct_payers,
         sum(worth) FILTER (diamond_sub_flag = 'diamond_sub' AND status = 'AUTHORIZED') AS authorized
  FROM {{account_payments}}
  GROUP BY ALL
) ON day = r.dt AND locale IS NOT DISTINCT FROM r.region
