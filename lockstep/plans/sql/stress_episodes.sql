WITH numbered AS (
    SELECT *, count(*) FILTER (regime <> 'STRESS') OVER (gauge ORDER BY price_date) AS episode,
           max(price_date) OVER gauge AS last_date
    FROM $stress_regimes
    WINDOW gauge AS (PARTITION BY universe_id, window_days)
)
SELECT universe_id, window_days, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS n_days,
       first(price_date ORDER BY corr_zscore DESC, price_date) AS peak_date, max(corr_zscore) AS peak_zscore,
       bool_or(price_date = last_date) AS is_open
FROM numbered
WHERE regime = 'STRESS'
GROUP BY universe_id, window_days, episode
