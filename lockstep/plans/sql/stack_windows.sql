SELECT * EXCLUDE (corr_key) FROM $rolling_correlations
QUALIFY count(*) OVER (PARTITION BY price_date, ticker_a, ticker_b) = 2
