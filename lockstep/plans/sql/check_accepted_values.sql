SELECT asset_class, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
FROM prices
WHERE asset_class NOT IN ('equity', 'bond', 'commodity', 'crypto', 'fx')
GROUP BY asset_class
