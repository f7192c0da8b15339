SELECT price_date, ticker_a, ticker_b, window_days, count(*) OVER frame AS n,
       sum(x) OVER frame AS sx, sum(y) OVER frame AS sy,
       sum(x * x) OVER frame AS sxx, sum(y * y) OVER frame AS syy, sum(x * y) OVER frame AS sxy
FROM (SELECT *, return_a AS x, return_b AS y, unnest([30, 90]) AS window_days FROM $pair_returns)
WINDOW frame AS (PARTITION BY ticker_a, ticker_b, window_days ORDER BY price_date ROWS window_days - 1 PRECEDING)
