SELECT corr_key, count(*) AS n_rows, min(ticker_a || '-' || ticker_b) AS tickers
FROM $rolling_correlations
GROUP BY corr_key
HAVING n_rows > 1
