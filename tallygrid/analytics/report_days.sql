-- The days of the reporting window.
SELECT DATE '2025-03-01' + n::INT AS dt FROM range(106) numbers(n)
