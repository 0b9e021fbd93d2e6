-- Each sender's level and tier on their gift days.
SELECT *, CASE WHEN crown_levels < 0 THEN 'unranked' WHEN crown_levels = 0 THEN 'no_crown' WHEN crown_levels <= 5 THEN 'red'
               WHEN crown_levels <= 10 THEN 'pla' ELSE 'golden' END AS tier
FROM {{daily_crown_rank}}
WHERE fromuserid IS NOT NULL AND day IS NOT NULL AND crown_levels IS NOT NULL
