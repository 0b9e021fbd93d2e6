SELECT day, userid, locale, level AS crown_levels, txn_type, segment, sum(worth)::DOUBLE AS dollars,
       count(DISTINCT userid) AS payers_ct
FROM {{ranked_payments}}
WHERE day BETWEEN '2025-03-01' AND '2025-06-14'
GROUP BY ALL
