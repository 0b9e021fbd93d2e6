-- Paid checkouts that brought in cash from a known buyer at a known time.
SELECT *, datecreated::DATE AS day, date_trunc('month', datecreated)::DATE AS month
FROM store_transaction
WHERE status IN ('COMPLETED', 'AUTHORIZED') AND amountdollars > 0 AND userid IS NOT NULL AND datecreated IS NOT NULL
