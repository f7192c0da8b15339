SELECT * EXCLUDE (decoupling_rank) FROM $decoupling_flags WHERE abs(decoupling_zscore) >= 1.5
