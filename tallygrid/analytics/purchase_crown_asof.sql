SELECT transactionid, userid, datecreated, amountdollars, level_time, crown_level
FROM {{purchases}}
ASOF LEFT JOIN (
  SELECT fromuserid, datecreated AS level_time, max(if(reserved_int_5 = -1, 0, reserved_int_5)) AS crown_level
  FROM goodie_transaction
  WHERE reserved_int_5 IS NOT NULL AND datecreated IS NOT NULL
  GROUP BY ALL
) ON userid = fromuserid AND datecreated >= level_time
