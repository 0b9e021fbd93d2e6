-- The revenue report without its window.
SELECT day AS dt, locale AS region, sum(worth)::DOUBLE AS total_gross,
       sum(if(txn_type = 'external', worth, 0))::DOUBLE AS external_rev,
       sum(if(txn_type = 'internal', worth, 0))::DOUBLE AS internal_rev,
       sum(if(level > 10, worth, 0))::DOUBLE AS golden_crown_rev,
       sum(if(level BETWEEN 6 AND 10, worth, 0))::DOUBLE AS pla_crown_rev,
       sum(if(level BETWEEN 1 AND 5, worth, 0))::DOUBLE AS red_crown_rev,
       sum(if(level = 0, worth, 0))::DOUBLE AS no_crown_rev,
       count(DISTINCT payer) FILTER (txn_type = 'external') AS external_payers,
       count(DISTINCT payer) FILTER (txn_type = 'internal') AS interanl_payers,
       count(DISTINCT payer) FILTER (level > 10) AS golden_payers,
       count(DISTINCT payer) FILTER (level BETWEEN 6 AND 10) AS pla_payers,
       count(DISTINCT payer) FILTER (level BETWEEN 1 AND 5) AS red_payers,
       count(DISTINCT payer) FILTER (level = 0) AS no_crown_payers
FROM (SELECT *, (userid, level, txn_type, segment) AS payer FROM {{ranked_payments}})
GROUP BY ALL
