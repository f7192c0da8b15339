WITH chosen AS (
    SELECT universe_id FROM universe_members WHERE ticker IN ('MKT00', 'BND00')
    GROUP BY universe_id HAVING count(DISTINCT ticker) = 2 ORDER BY universe_id LIMIT 1
),
places AS (
    SELECT universe_id, ticker, min(display_order) FROM universe_members JOIN chosen USING (universe_id) GROUP BY ALL
)
SELECT universe_id, 'heatmap' AS panel, row_number() OVER (ORDER BY down, ticker_a, across, ticker_b)::INT AS position,
       price_date, window_days, ticker_a, ticker_b, correlation AS value, NULL AS signal, NULL AS label
FROM $correlation_matrix_latest
JOIN places AS one (universe_id, ticker_a, down) USING (universe_id, ticker_a)
JOIN places AS other (universe_id, ticker_b, across) USING (universe_id, ticker_b)
WHERE window_days = 90
UNION ALL
SELECT universe_id, 'pair', row_number() OVER (ORDER BY price_date, window_days)::INT,
       price_date, window_days, 'BND00', 'MKT00', correlation, NULL, NULL
FROM $pair_history, chosen
UNION ALL
SELECT universe_id, 'regime', row_number() OVER (ORDER BY price_date)::INT,
       price_date, 90, NULL, NULL, avg_corr, regime, NULL
FROM $regime_timeline JOIN chosen USING (universe_id)
UNION ALL
SELECT universe_id, 'decoupling', row_number() OVER (ORDER BY decoupling_rank, ticker)::INT,
       price_date, 90, ticker, NULL, decoupling_zscore, signal, label
FROM $decoupling_snapshot
JOIN (SELECT universe_id, ticker, decoupling_rank FROM $decoupling_leaderboard) USING (universe_id, ticker)
JOIN chosen USING (universe_id)
