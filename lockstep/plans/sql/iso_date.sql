SELECT price_date, strftime(price_date, '%Y-%m-%d') AS text FROM $trading_calendar
