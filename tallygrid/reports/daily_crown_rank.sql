SELECT fromuserid, datecreated::DATE AS day, max(if(reserved_int_5 = -1, 0, reserved_int_5)) AS crown_levels
FROM goodie_transaction
GROUP BY ALL
