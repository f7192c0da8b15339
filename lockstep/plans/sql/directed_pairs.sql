SELECT universe_id, price_date, window_days, unnest([ticker_a, ticker_b]) AS ticker, correlation
FROM $universe_correlations
