SELECT * FROM $correlation_matrix_latest
