WITH days AS MATERIALIZED (
    SELECT ticker, price_date,
           log_return < 0 AND 20 * rank() OVER (history ORDER BY log_return) <= count(*) OVER history AS is_worst
    FROM $aligned_returns
    WINDOW history AS (PARTITION BY ticker)
)
SELECT ticker_a, ticker_b, count(*) AS n_obs, count(*) FILTER (a) AS n_worst_a, count(*) FILTER (b) AS n_worst_b,
       count(*) FILTER (a AND b) AS n_joint, n_joint * n_obs / nullif(n_worst_a * n_worst_b, 0) AS lift
FROM $listed_pairs
JOIN days AS one (ticker_a, price_date, a) USING (ticker_a)
JOIN days AS other (ticker_b, price_date, b) USING (ticker_b, price_date)
GROUP BY ticker_a, ticker_b
HAVING n_obs >= 60
