SELECT * EXCLUDE (corr_key)
FROM $full_windows_only JOIN $rolling_correlations USING (price_date, ticker_a, ticker_b, window_days)
