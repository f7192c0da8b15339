SELECT universe_id, price_date, avg_corr, corr_dispersion, corr_zscore, regime FROM $stress_regimes
WHERE window_days = 90
ORDER BY universe_id, price_date
