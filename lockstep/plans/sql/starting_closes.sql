SELECT ticker, date, adj_close, volume FROM prices
WHERE isfinite(adj_close) AND adj_close > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY adj_close DESC, volume DESC NULLS LAST) = 1
