WITH signed AS (
    SELECT *, lag(correlation) OVER (PARTITION BY ticker_a, ticker_b ORDER BY price_date) AS previous_corr
    FROM $rolling_correlations
    WHERE window_days = 90 AND abs(correlation) > 1e-9
),
runs AS MATERIALIZED (
    SELECT *, count(*) FILTER (correlation * previous_corr < 0)
              OVER (PARTITION BY ticker_a, ticker_b ORDER BY price_date) AS run
    FROM signed
)
SELECT ticker_a, ticker_b, price_date, previous_corr, correlation,
       IF(correlation > 0, 'hedge_lost', 'hedge_regained') AS direction, n_days_before
FROM runs
JOIN (SELECT ticker_a, ticker_b, run + 1 AS run, count(*) AS n_days_before FROM runs GROUP BY ALL)
USING (ticker_a, ticker_b, run)
WHERE correlation * previous_corr < 0
