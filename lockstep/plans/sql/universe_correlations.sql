SELECT universe_id, price_date, window_days, ticker_a, ticker_b, correlation
FROM $rolling_correlations JOIN $universe_pairs USING (ticker_a, ticker_b)
