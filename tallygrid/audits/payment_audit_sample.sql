SELECT month, draw_no::INT AS draw_no, transactionid, datecreated, amountdollars, whole::DOUBLE AS month_dollars
FROM (
  SELECT *, sum(amountdollars) OVER (PARTITION BY month) AS whole,
         sum(amountdollars) OVER (PARTITION BY month ORDER BY datecreated, transactionid, amountdollars) AS running
  FROM {{purchases}}
) JOIN range(1, 101) draws(draw_no) ON running * 200 >= whole * (2 * draw_no - 1)
QUALIFY row_number() OVER (PARTITION BY month, draw_no ORDER BY running) = 1
