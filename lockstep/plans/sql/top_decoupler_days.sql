SELECT *, rank() OVER (PARTITION BY universe_id, window_days, price_year ORDER BY n_days DESC) AS year_rank
FROM (
    SELECT universe_id, window_days, year(price_date)::INT AS price_year, ticker, count(*) AS n_days
    FROM $decoupling_flags
    WHERE decoupling_rank = 1 AND decoupling_zscore IS NOT NULL
    GROUP BY ALL
)
