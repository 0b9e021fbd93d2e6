-- Paid payments of open accounts with the payer's crown level of that day.
SELECT p.*, ifnull(r.crown_levels, if(globalspenderrank < 0, 0, globalspenderrank)) AS level
FROM {{account_payments}} p LEFT JOIN {{daily_crown_rank}} r ON r.fromuserid = p.userid AND r.day = p.day
