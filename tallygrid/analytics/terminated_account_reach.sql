WITH RECURSIVE steps AS (
  SELECT DISTINCT fromuserid, touserid FROM goodie_transaction WHERE amountbars > 0 AND touserid IS NOT NULL
), reached(userid, hops, source_userid) USING KEY (userid) AS (
  SELECT DISTINCT userid, 0, userid FROM users_data WHERE terminated <> 0 AND userid IS NOT NULL
  UNION ALL
  SELECT touserid, min(hops) + 1, min(source_userid)
  FROM reached JOIN steps ON fromuserid = userid
  WHERE touserid NOT IN (SELECT userid FROM recurring.reached)
  GROUP BY touserid
)
SELECT * FROM reached WHERE hops > 0
