SELECT * FROM $lagged_baseline WHERE baseline_corr IS NOT NULL
