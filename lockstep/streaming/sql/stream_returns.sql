WITH merged AS MATERIALIZED $merged_prices
SELECT ticker, price_date, adj_close, log_return FROM (WITH prices AS (FROM merged) FROM $aligned_returns)
