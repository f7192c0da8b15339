WITH month_ends AS (
    SELECT * FROM $universe_correlations
    QUALIFY price_date = max(price_date) OVER (PARTITION BY universe_id, window_days, last_day(price_date))
)
SELECT DISTINCT universe_id, price_date, window_days,
       unnest([m.ticker_a, m.ticker_b, m.ticker_a, m.ticker_b]) AS ticker_a,
       unnest([m.ticker_b, m.ticker_a, m.ticker_a, m.ticker_b]) AS ticker_b,
       unnest([m.correlation, m.correlation, 1, 1]) AS correlation
FROM month_ends m
