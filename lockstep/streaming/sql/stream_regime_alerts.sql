WITH merged AS MATERIALIZED $merged_prices
SELECT universe_id, window_days, price_date, IF(regime = 'STRESS', 'stress_start', 'stress_end') AS alert,
       lag(regime) OVER (PARTITION BY universe_id, window_days ORDER BY price_date) AS previous_regime,
       regime, corr_zscore
FROM (WITH prices AS (FROM merged) FROM $stress_regimes)
QUALIFY (regime = 'STRESS') <> (previous_regime = 'STRESS')
