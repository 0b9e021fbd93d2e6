SELECT userid, day, locale, gross_rev::DOUBLE AS gross_rev, external_rev::DOUBLE AS external_rev,
       (d.gross_rev - d.external_rev::DECIMAL(38, 8))::DOUBLE AS internal_rev
FROM {{exact_payer_days}} d
