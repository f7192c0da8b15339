SELECT *, (calm_corr < 0 AND stress_corr > 0) IS TRUE AS hedge_fails
FROM (
    SELECT universe_id, window_days, ticker_a, ticker_b, count(*) FILTER (regime = 'STRESS') AS n_stress_days,
           mean(correlation) FILTER (regime = 'STRESS') AS stress_corr,
           mean(correlation) FILTER (regime = 'NORMAL') AS normal_corr,
           mean(correlation) FILTER (regime = 'CALM') AS calm_corr
    FROM $universe_correlations JOIN $stress_regimes USING (universe_id, window_days, price_date)
    WHERE correlation IS NOT NULL AND regime <> 'WARMUP'
    GROUP BY ALL
)
