WITH dates AS (
    SELECT 'stg_prices' AS model, price_date FROM $clean_prices
    UNION ALL SELECT 'stg_returns', price_date FROM $aligned_returns
    UNION ALL SELECT 'int_returns_paired', price_date FROM $pair_returns
    UNION ALL SELECT 'fct_rolling_correlations', price_date FROM $rolling_correlations
    UNION ALL SELECT 'fct_stress_regimes', price_date FROM $stress_regimes
    UNION ALL SELECT 'fct_decoupling_flags', price_date FROM $decoupling_flags
    UNION ALL SELECT 'fct_correlation_matrix_latest', price_date FROM $correlation_matrix_latest
),
models (model, layer, materialized) AS (
    VALUES ('stg_prices', 'staging', 'view'), ('stg_returns', 'staging', 'view'),
           ('int_returns_paired', 'staging', 'view'), ('fct_rolling_correlations', 'marts', 'table'),
           ('fct_stress_regimes', 'marts', 'table'), ('fct_decoupling_flags', 'marts', 'table'),
           ('fct_correlation_matrix_latest', 'marts', 'table')
)
SELECT models.*, count(price_date) AS n_rows, min(price_date) AS first_date, max(price_date) AS last_date
FROM models LEFT JOIN dates USING (model)
GROUP BY ALL
