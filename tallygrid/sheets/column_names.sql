-- The columns A to ZZZ with their numbers.
WITH capitals AS (SELECT chr(code::INT) AS letter FROM range(65, 91) codes(code))
SELECT (row_number() OVER (ORDER BY length(letters), letters))::INT AS col_no, letters
FROM (
  SELECT letter AS letters FROM capitals
  UNION ALL SELECT a.letter || b.letter FROM capitals a, capitals b
  UNION ALL SELECT a.letter || b.letter || c.letter FROM capitals a, capitals b, capitals c
)
