SELECT universe_id, window_days, price_date, n_pairs, avg_corr, corr_zscore, regime,
       coalesce(n_scored, 0) AS n_scored, coalesce(n_decoupling, 0) AS n_decoupling,
       coalesce(n_contagion, 0) AS n_contagion, min_score, coalesce(n_cells, 0) AS n_cells, max_cell
FROM $stress_regimes
LEFT JOIN (
    SELECT universe_id, window_days, price_date, count(*) AS n_scored, min(decoupling_score) AS min_score,
           count(*) FILTER (decoupling_flag) AS n_decoupling, count(*) FILTER (contagion_flag) AS n_contagion
    FROM $decoupling_flags
    GROUP BY ALL) USING (universe_id, window_days, price_date)
LEFT JOIN (
    SELECT universe_id, window_days, price_date, count(*) AS n_cells,
           max(correlation) FILTER (ticker_a != ticker_b) AS max_cell
    FROM $correlation_matrix_latest
    GROUP BY ALL) USING (universe_id, window_days, price_date)
