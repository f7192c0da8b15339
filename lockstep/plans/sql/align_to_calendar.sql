SELECT * FROM $clean_prices SEMI JOIN $trading_calendar USING (price_date)
