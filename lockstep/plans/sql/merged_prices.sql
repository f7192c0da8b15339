SELECT date, ticker, NULL::VARCHAR AS name, NULL::VARCHAR AS asset_class, adj_close, volume
FROM $merge_price_updates
