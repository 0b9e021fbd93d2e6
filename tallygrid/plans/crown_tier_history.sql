WITH runs AS (
  SELECT fromuserid, min(day) AS valid_from, tier, count(*) AS gift_days, max(crown_levels) AS top_level
  FROM (
    SELECT *, row_number() OVER (PARTITION BY fromuserid ORDER BY day)
              - row_number() OVER (PARTITION BY fromuserid, tier ORDER BY day) AS run
    FROM {{daily_tiers}}
  )
  GROUP BY fromuserid, tier, run
)
SELECT fromuserid, valid_from, lead(valid_from) OVER (PARTITION BY fromuserid ORDER BY valid_from) AS valid_to,
       tier, gift_days, top_level
FROM runs
