SELECT universe_id, price_date, window_days, ticker_a AS ticker FROM $matrix_diagonal
