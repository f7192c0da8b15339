WITH runs AS MATERIALIZED (
    SELECT run_date, timezone('UTC', timezone('America/New_York', run_date + TIME '18:00')) AS cut_off
    FROM (SELECT DISTINCT timezone('America/New_York', timezone('UTC', sent_at))::DATE AS run_date FROM quote_feed)
    WHERE isodow(run_date) <= 5),
known_closes AS MATERIALIZED (
    SELECT run_date, ticker, date AS price_date, adj_close
    FROM runs JOIN (FROM $usable_messages UNION ALL BY NAME FROM $starting_closes)
         ON coalesce(sent_at, '-infinity') <= cut_off
    QUALIFY row_number() OVER (
        PARTITION BY run_date, ticker, date ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1),
known_returns AS MATERIALIZED (
    SELECT run_date, ticker, price_date,
           ln(adj_close / lag(adj_close) OVER (PARTITION BY run_date, ticker ORDER BY price_date)) AS log_return
    FROM known_closes SEMI JOIN (FROM known_closes WHERE ticker = 'MKT00') USING (run_date, price_date)
    QUALIFY log_return IS NOT NULL),
known_correlations AS (
    SELECT run_date, price_date, ticker_a, ticker_b, window_days,
           IF(min(x) OVER frame < max(x) OVER frame AND min(y) OVER frame < max(y) OVER frame,
              corr(x, y) OVER frame, NULL) AS correlation
    FROM (
        SELECT a.run_date, a.price_date, ticker_a, ticker_b, a.log_return AS x, b.log_return AS y,
               unnest([30, 90]) AS window_days
        FROM $listed_pairs
        JOIN known_returns a ON a.ticker = ticker_a
        JOIN known_returns b ON b.ticker = ticker_b AND b.run_date = a.run_date AND b.price_date = a.price_date)
    WINDOW frame AS (
        PARTITION BY run_date, ticker_a, ticker_b, window_days ORDER BY price_date ROWS window_days - 1 PRECEDING)
    QUALIFY count(*) OVER frame = window_days),
known_gauges AS (
    SELECT run_date, universe_id, window_days, price_date, count(*) AS n_pairs, avg(correlation) AS avg_corr
    FROM known_correlations JOIN $universe_pairs USING (ticker_a, ticker_b)
    GROUP BY ALL),
signals AS (
    SELECT * EXCLUDE (avg_corr),
           IF(count(*) OVER last_year >= 60 AND stddev_samp(avg_corr) OVER last_year > 1e-13,
              (avg_corr - avg(avg_corr) OVER last_year) / stddev_samp(avg_corr) OVER last_year, NULL) AS corr_zscore
    FROM known_gauges
    WINDOW last_year AS (PARTITION BY run_date, universe_id, window_days ORDER BY price_date ROWS 251 PRECEDING)
    QUALIFY price_date = max(price_date) OVER (PARTITION BY run_date, universe_id, window_days)),
merged AS MATERIALIZED $merged_prices,
hindsight AS (
    SELECT universe_id, window_days, price_date, n_pairs AS final_n_pairs, corr_zscore AS final_zscore,
           regime AS final_regime
    FROM (WITH prices AS (FROM merged) FROM $stress_regimes))
SELECT signals.*,
       CASE WHEN corr_zscore >= 1 THEN 'STRESS' WHEN corr_zscore <= -1 THEN 'CALM'
            WHEN corr_zscore IS NOT NULL THEN 'NORMAL' ELSE 'WARMUP' END AS regime,
       final_n_pairs, final_zscore, final_regime, regime IS DISTINCT FROM final_regime AS revised
FROM signals LEFT JOIN hindsight USING (universe_id, window_days, price_date)
