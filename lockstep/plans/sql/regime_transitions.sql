SELECT universe_id, window_days, regime, next_regime, count(*) AS n_days,
       count(*) / sum(count(*)) OVER (PARTITION BY universe_id, window_days, regime) AS share
FROM (
    SELECT *, lead(regime) OVER (PARTITION BY universe_id, window_days ORDER BY price_date) AS next_regime
    FROM $stress_regimes
)
WHERE 'WARMUP' NOT IN (regime, next_regime)
GROUP BY universe_id, window_days, regime, next_regime
