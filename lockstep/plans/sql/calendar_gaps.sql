SELECT ticker, price_date AS last_seen, lead(price_date) OVER history AS next_seen,
       lead(session) OVER history - session - 1 AS n_missing
FROM $daily_closes JOIN $sessions USING (price_date)
WINDOW history AS (PARTITION BY ticker ORDER BY price_date)
QUALIFY n_missing > 0
