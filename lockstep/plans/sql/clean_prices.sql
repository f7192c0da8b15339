SELECT date AS price_date, ticker, name AS asset_name, asset_class, adj_close, volume
FROM prices
WHERE isfinite(adj_close) AND adj_close > 0
