SELECT universe_id, price_date, regime, avg_corr FROM $stress_regimes
WHERE window_days = 90 AND regime IN ('STRESS', 'CALM')
