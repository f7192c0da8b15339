SELECT universe_id, price_date, window_days, count(*) AS n_assets,
       sum(mean(log_return ** 2)) OVER frame / nullif(sum(mean(log_return) ** 2) OVER frame, 0) AS n_effective
FROM (SELECT DISTINCT universe_id, ticker, unnest([30, 90]) AS window_days FROM universe_members)
JOIN $aligned_returns USING (ticker)
GROUP BY universe_id, price_date, window_days
WINDOW frame AS (PARTITION BY universe_id, window_days ORDER BY price_date ROWS window_days - 1 PRECEDING)
QUALIFY count(*) OVER frame = window_days
