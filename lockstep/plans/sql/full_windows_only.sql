SELECT * FROM $rolling_moments WHERE n = window_days
