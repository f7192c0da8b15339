WITH mart AS MATERIALIZED $rolling_correlations,
checked (table_name, n_rows, checks) AS (
    SELECT 'prices', count(*), [
        ('date', 'not_null', count(*) - count(date)),
        ('ticker', 'not_null', count(*) - count(ticker)),
        ('adj_close', 'not_null', count(*) - count(adj_close))
    ] FROM prices
    UNION ALL SELECT 'stg_prices', count(*), [
        ('price_date', 'not_null', count(*) - count(price_date)),
        ('ticker', 'not_null', count(*) - count(ticker)),
        ('adj_close', 'not_null', count(*) - count(adj_close))
    ] FROM $clean_prices
    UNION ALL SELECT 'stg_returns', count(*), [
        ('log_return', 'not_null', count(*) - count(log_return))
    ] FROM $aligned_returns
    UNION ALL SELECT 'fct_rolling_correlations', count(*), [
        ('corr_key', 'not_null', count(*) - count(corr_key)),
        ('corr_key', 'unique', (SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY corr_key HAVING count(*) > 1))),
        ('correlation', 'not_null', count(*) - count(correlation)),
        ('correlation', 'in_bounds', count(*) FILTER (abs(correlation) > 1.0001)),
        ('window_days', 'accepted_values', count(DISTINCT window_days) FILTER (window_days NOT IN (30, 90)))
    ] FROM mart
    UNION ALL SELECT 'fct_stress_regimes', count(*), [
        ('regime', 'not_null', count(*) - count(regime)),
        ('regime', 'accepted_values',
         count(DISTINCT regime) FILTER (regime NOT IN ('STRESS', 'NORMAL', 'CALM', 'WARMUP'))),
        ('avg_corr', 'not_null', count(*) - count(avg_corr))
    ] FROM $stress_regimes
    UNION ALL SELECT 'fct_decoupling_flags', count(*), [
        ('ticker', 'not_null', count(*) - count(ticker))
    ] FROM $decoupling_flags
    UNION ALL SELECT 'fct_correlation_matrix_latest', count(*), [
        ('correlation', 'not_null', count(*) - count(correlation))
    ] FROM $correlation_matrix_latest
)
SELECT table_name, outcome[1] AS column_name, outcome[2] AS check_name, n_rows, outcome[3] AS n_failures,
       n_failures = 0 AS passed
FROM (SELECT *, unnest(checks) AS outcome FROM checked)
