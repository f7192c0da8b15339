SELECT event_id, price_date
FROM market_events JOIN $trading_calendar ON price_date BETWEEN start_date AND coalesce(end_date, price_date)
