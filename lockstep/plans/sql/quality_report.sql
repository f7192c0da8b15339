SELECT * EXCLUDE (n_rows) FROM $check_outcomes
