SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, count(DISTINCT ticker) AS n_tickers
FROM prices
