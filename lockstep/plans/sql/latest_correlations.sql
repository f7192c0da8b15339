SELECT * FROM $correlation_matrix_latest WHERE ticker_a < ticker_b
