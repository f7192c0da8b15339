SELECT ticker, price_date, adj_close, ln(adj_close / lag(adj_close) OVER history) AS log_return
FROM $daily_closes
WINDOW history AS (PARTITION BY ticker ORDER BY price_date)
QUALIFY row_number() OVER history > 1
