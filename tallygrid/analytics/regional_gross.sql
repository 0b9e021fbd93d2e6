-- Every region's gross on every day of the first half of 2025.
WITH payer_days AS {{exact_payer_days}}
SELECT DATE '2025-01-01' + n::INT AS day, r.locale AS region, ifnull(sum(gross_rev), 0) AS amount
FROM (SELECT DISTINCT locale FROM payer_days) r
CROSS JOIN range(181) numbers(n)
LEFT JOIN payer_days p ON p.locale IS NOT DISTINCT FROM r.locale AND p.day = DATE '2025-01-01' + n::INT
GROUP BY n, r.locale
