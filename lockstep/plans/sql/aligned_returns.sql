SELECT ticker, asset_name, asset_class, price_date, adj_close, ln(adj_close / previous) AS log_return
FROM (
    SELECT *, lag(adj_close) OVER history AS previous
    FROM $daily_closes SEMI JOIN $trading_calendar USING (price_date)
    WINDOW history AS (PARTITION BY ticker ORDER BY price_date)
)
WHERE previous IS NOT NULL
