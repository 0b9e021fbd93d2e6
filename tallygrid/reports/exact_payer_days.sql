-- Revenue per payer, day and locale, with exact sums.
SELECT userid, day, locale, sum(worth) AS gross_rev, sum(amountdollars) AS external_rev
FROM {{account_payments}}
WHERE diamond_sub_flag = 'non_diamond_sub' OR status = 'COMPLETED'
GROUP BY ALL
