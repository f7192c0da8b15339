WITH cells AS MATERIALIZED (SELECT * FROM $matrix_tickers WHERE window_days = 90)
SELECT universe_id, ticker, coalesce(n, 0) AS n_returns, last_return, matrix_date,
       CASE WHEN n IS NULL THEN 'no_returns' WHEN n < 90 THEN 'short_history'
            WHEN last_return < matrix_date THEN 'stale' ELSE 'too_few_common_days' END AS reason
FROM (SELECT universe_id, ticker FROM universe_members EXCEPT SELECT universe_id, ticker FROM cells)
LEFT JOIN (
    SELECT ticker, count(*) AS n, max(price_date) AS last_return FROM $aligned_returns GROUP BY ticker
) USING (ticker)
LEFT JOIN (SELECT DISTINCT universe_id, price_date AS matrix_date FROM cells) USING (universe_id)
