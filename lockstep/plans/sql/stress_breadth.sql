SELECT price_date, window_days, n_universes, n_stress, n_stress / nullif(n_universes, 0) AS stress_share,
       coalesce(n_decoupling, 0) AS n_decoupling, coalesce(n_contagion, 0) AS n_contagion
FROM (
    SELECT price_date, window_days, count(corr_zscore) AS n_universes,
           count(*) FILTER (regime = 'STRESS') AS n_stress
    FROM $stress_regimes GROUP BY ALL
)
LEFT JOIN (
    SELECT price_date, window_days, count(DISTINCT ticker) FILTER (decoupling_flag) AS n_decoupling,
           count(DISTINCT ticker) FILTER (contagion_flag) AS n_contagion
    FROM $decoupling_flags GROUP BY ALL
) USING (price_date, window_days)
