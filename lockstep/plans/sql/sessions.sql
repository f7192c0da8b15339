SELECT price_date, row_number() OVER (ORDER BY price_date) AS session FROM $trading_calendar
