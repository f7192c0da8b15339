SELECT ticker_a, ticker_b, window_days,
       min_corr, min(price_date) FILTER (correlation <= min_corr + 1e-9) AS min_date,
       max_corr, min(price_date) FILTER (correlation >= max_corr - 1e-9) AS max_date
FROM (
    SELECT *, min(correlation) OVER history AS min_corr, max(correlation) OVER history AS max_corr
    FROM $rolling_correlations
    WHERE correlation IS NOT NULL
    WINDOW history AS (PARTITION BY ticker_a, ticker_b, window_days)
)
GROUP BY ALL
