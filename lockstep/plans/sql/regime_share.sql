SELECT universe_id, window_days, regime, count(*) AS n_days,
       count(*) / sum(count(*)) OVER (PARTITION BY universe_id, window_days) AS share
FROM $stress_regimes
GROUP BY universe_id, window_days, regime
