WITH mart AS MATERIALIZED $rolling_correlations
SELECT price_date, ticker_a, ticker_b, fast.correlation AS corr_30, slow.correlation AS corr_90,
       corr_30 - corr_90 AS gap, IF(gap < 0, 'decoupling', 'contagion') AS direction
FROM mart fast JOIN mart slow USING (price_date, ticker_a, ticker_b)
WHERE fast.window_days = 30 AND slow.window_days = 90 AND abs(gap) >= 0.4
