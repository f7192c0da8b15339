SELECT price_date, window_days, correlation FROM $rolling_correlations
WHERE (ticker_a, ticker_b) = ('BND00', 'MKT00')
ORDER BY price_date, window_days
