SELECT date, ticker, name, asset_class, adj_close, volume
FROM $scan_quotes
JOIN (SELECT ticker, max(fetched_at) AS fetched_at FROM quotes GROUP BY ticker) USING (ticker, fetched_at)
JOIN assets USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY adj_close DESC, volume DESC) = 1
