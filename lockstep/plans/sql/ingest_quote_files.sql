SELECT date, ticker, name, asset_class, adj_close, volume, file_id
FROM $quote_file_lines JOIN assets USING (ticker)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, file_id DESC, line_number DESC) = 1
