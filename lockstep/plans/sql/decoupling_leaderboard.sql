SELECT universe_id, price_date, decoupling_rank, * EXCLUDE (universe_id, price_date, decoupling_rank, window_days)
FROM $decoupling_flags
WHERE window_days = 90
QUALIFY price_date = max(price_date) OVER (PARTITION BY universe_id)
ORDER BY universe_id, decoupling_rank, ticker
