SELECT 'download' AS channel, date, ticker, adj_close, volume FROM $drop_missing_close WHERE date IS NOT NULL
UNION ALL SELECT 'file', date, ticker, adj_close, volume FROM $quote_file_lines WHERE reason IS NULL
UNION ALL SELECT 'feed', date, ticker, adj_close, volume FROM $feed_daily_closes
