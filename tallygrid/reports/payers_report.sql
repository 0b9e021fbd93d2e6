SELECT * FROM {{payers_of_all_days}} WHERE dt BETWEEN '2025-03-01' AND '2025-06-14'
