WITH monthly AS (
  SELECT fromuserid, date_trunc('month', day)::DATE AS month, arg_max(tier, day) AS tier FROM {{daily_tiers}} GROUP BY ALL
)
SELECT a.month, a.tier AS from_tier, ifnull(b.tier, 'inactive') AS to_tier, count(*) AS senders,
       count(*) / sum(count(*)) OVER (PARTITION BY a.month, a.tier) AS share
FROM monthly a LEFT JOIN monthly b ON b.fromuserid = a.fromuserid AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.month <= '2025-04-01'
GROUP BY a.month, a.tier, b.tier
