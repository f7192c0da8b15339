WITH moves AS MATERIALIZED (SELECT ticker, price_date, log_return FROM $aligned_returns)
SELECT price_date, ticker_a, ticker_b, return_a, return_b
FROM $listed_pairs
JOIN moves AS one (ticker_a, price_date, return_a) USING (ticker_a)
JOIN moves AS other (ticker_b, price_date, return_b) USING (ticker_b, price_date)
