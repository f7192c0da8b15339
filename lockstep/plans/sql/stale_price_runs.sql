SELECT ticker, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS n_days,
       min(adj_close) AS adj_close, n_days >= 30 AS voids_window
FROM (
    SELECT *, count(*) FILTER (log_return <> 0) OVER (PARTITION BY ticker ORDER BY price_date) AS run
    FROM $aligned_returns
)
WHERE log_return = 0
GROUP BY ticker, run
HAVING n_days >= 5
