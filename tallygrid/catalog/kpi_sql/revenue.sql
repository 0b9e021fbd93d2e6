-- Daily gross and payer counts per region, by payment type and crown tier (Spark SQL).
-- Bookings and account rows are counted before they are joined, so no join multiplies rows.
WITH booked AS (
  SELECT exttransactionid AS receipt, count(*) AS bookings, sum(totaldiamonds) AS diamonds
  FROM diamond_transactions
  WHERE status IN ('COMPLETED', 'AUTHORIZED')
  GROUP BY ALL
),
paid AS (
  SELECT userid, datecreated, amountdollars <=> 0 AS in_diamonds,
         amountdollars * ifnull(bookings, 1) * 10000 - ifnull(diamonds, 0) AS diamond_worth
  -- Joining on the hash as well lets Spark split a receipt that many checkouts share, and spreads those without one.
  FROM store_transaction LEFT JOIN booked
    ON if(exttransactionid IS NULL, hash(datecreated), hash(exttransactionid)) = hash(receipt) AND exttransactionid = receipt
  WHERE status IN ('COMPLETED', 'AUTHORIZED') AND (amountdollars > 0 OR startswith(exttransactionid, 'diamond'))
  UNION ALL
  SELECT userid, datecreated, true, -totaldiamonds
  FROM diamond_transactions_est
  WHERE status IN ('COMPLETED', 'AUTHORIZED') AND type = 'BUY_GIFT_SUBSCRIPTION'
),
spend AS (
  SELECT userid, to_date(datecreated) AS dt, in_diamonds, sum(diamond_worth) AS diamond_worth
  FROM paid
  GROUP BY ALL
),
gifted AS (
  SELECT fromuserid AS userid, to_date(datecreated) AS dt, max(if(reserved_int_5 = -1, 0, reserved_int_5)) AS day_level
  FROM goodie_transaction
  GROUP BY ALL
),
profiles AS (
  SELECT userid, locale AS region, if(globalspenderrank < 0, 0, globalspenderrank) AS standing_level,
         -- The language segments; the first that applies counts.
         CASE WHEN language IN ('en', 'es', 'de', 'tr') THEN language
              WHEN language = 'ar' AND country IN ('SA', 'AE', 'KW') THEN 'mena-gulf'
              WHEN language IN ('fr', 'ar') AND country IN ('MA', 'DZ', 'CH', 'US', 'ES', 'IT', 'GB', 'CA', 'FR') THEN 'mena-na'
              WHEN language = 'ar' THEN 'mena-other'
         END AS segment,
         count(*) AS account_rows
  FROM users_data
  WHERE terminated = 0
  GROUP BY ALL
),
payers AS (
  SELECT dt, region, userid, segment, in_diamonds, ifnull(day_level, standing_level) AS level,
         CAST(sum(diamond_worth * account_rows) AS decimal(27, 4)) * 0.0001 AS worth
  FROM spend LEFT JOIN gifted USING (userid, dt) JOIN profiles USING (userid)
  WHERE dt >= add_months(trunc(:report_date, 'month'), -3) AND dt < :report_date
  GROUP BY ALL
)
SELECT dt, region, sum(worth) AS total_gross,
       sum(if(in_diamonds, 0, worth)) AS external_rev,
       sum(if(in_diamonds, worth, 0)) AS internal_rev,
       sum(if(level > 10, worth, 0)) AS golden_crown_rev,
       sum(if(level BETWEEN 6 AND 10, worth, 0)) AS pla_crown_rev,
       sum(if(level BETWEEN 1 AND 5, worth, 0)) AS red_crown_rev,
       sum(if(level = 0, worth, 0)) AS no_crown_rev,
       count_if(NOT in_diamonds) AS external_payers,
       count_if(in_diamonds) AS interanl_payers,
       count_if(level > 10) AS golden_payers,
       count_if(level BETWEEN 6 AND 10) AS pla_payers,
       count_if(level BETWEEN 1 AND 5) AS red_payers,
       count_if(level = 0) AS no_crown_payers
FROM payers
GROUP BY ALL
