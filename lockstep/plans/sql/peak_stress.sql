SELECT universe_id, window_days, price_date, avg_corr, corr_zscore FROM $stress_regimes
WHERE corr_zscore IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY universe_id, window_days ORDER BY corr_zscore DESC, price_date) = 1
