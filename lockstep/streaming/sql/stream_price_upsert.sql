SELECT ticker, date, merged.adj_close, merged.volume, message_id
FROM $merge_price_updates merged LEFT JOIN $feed_daily_closes USING (ticker, date)
