SELECT * FROM (
    SELECT event_id, universe_id, window_days, count(*) AS n_days,
           count(*) FILTER (regime = 'STRESS') AS n_stress_days,
           min(price_date) FILTER (regime = 'STRESS') AS first_stress_date, max(corr_zscore) AS peak_zscore
    FROM $stress_regimes JOIN $event_days USING (price_date)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT event_id, universe_id, window_days,
           first(ticker ORDER BY price_date, decoupling_rank, ticker) AS first_decoupler
    FROM $decoupling_flags JOIN $event_days USING (price_date)
    WHERE decoupling_flag
    GROUP BY ALL
) USING (event_id, universe_id, window_days)
