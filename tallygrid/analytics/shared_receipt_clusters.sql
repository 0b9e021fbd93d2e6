WITH RECURSIVE held AS (
  SELECT DISTINCT exttransactionid AS receipt, userid FROM store_transaction WHERE exttransactionid <> ''
), links AS (
  SELECT receipt, a.userid, b.userid AS other FROM held a JOIN held b USING (receipt) WHERE a.userid <> b.userid
), reach(userid, member) AS (
  SELECT userid, userid FROM links
  UNION
  SELECT reach.userid, other FROM reach JOIN links ON links.userid = member
)
SELECT userid, min(member) AS cluster_id, count(*) AS cluster_size, shared_receipts
FROM reach JOIN (SELECT userid, count(DISTINCT receipt) AS shared_receipts FROM links GROUP BY ALL) USING (userid)
GROUP BY ALL
