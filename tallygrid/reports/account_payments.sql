-- Paid payments, once per open row of their account.
SELECT p.*, p.datecreated::DATE AS day, u.locale, u.globalspenderrank,
       if(p.amountdollars = 0, 'internal', 'external') AS txn_type,
       CASE WHEN u.language IN ('en', 'es', 'de', 'tr') THEN u.language
            WHEN u.language = 'ar' AND u.country IN ('SA', 'AE', 'KW') THEN 'mena-gulf'
            WHEN u.language IN ('fr', 'ar') AND u.country IN ('MA', 'DZ', 'CH', 'US', 'ES', 'IT', 'GB', 'CA', 'FR') THEN 'mena-na'
            WHEN u.language = 'ar' THEN 'mena-other'
            ELSE 'other' END AS segment
FROM {{exact_payments}} p JOIN users_data u USING (userid)
WHERE p.status IN ('COMPLETED', 'AUTHORIZED') AND u.terminated = 0
