SELECT * FROM $correlation_matrix_monthly
QUALIFY price_date = max(price_date) OVER (PARTITION BY universe_id, window_days)
