SELECT * FROM $rolling_correlations WHERE window_days = 90
