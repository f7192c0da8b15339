SELECT * FROM $decoupling_scores
QUALIFY price_date = max(price_date) OVER (PARTITION BY universe_id, window_days)
