SELECT worth::DOUBLE AS total_amountdollars, * EXCLUDE (worth) FROM {{exact_payments}}
