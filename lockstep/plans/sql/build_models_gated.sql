WITH levels (table_name, level) AS (
    VALUES ('prices', 0), ('stg_prices', 1), ('stg_returns', 2), ('int_returns_paired', 3),
           ('fct_rolling_correlations', 4), ('fct_stress_regimes', 5), ('fct_decoupling_flags', 5),
           ('fct_correlation_matrix_latest', 5)
),
sizes (table_name, size) AS (SELECT model, n_rows FROM $build_models UNION ALL SELECT 'prices', count(*) FROM prices),
judged AS (
    SELECT table_name, level, size, count(*) FILTER (NOT passed) AS n_failed
    FROM levels JOIN sizes USING (table_name) LEFT JOIN $quality_report USING (table_name)
    GROUP BY ALL
)
SELECT table_name, CASE WHEN skipped THEN 'skipped' WHEN n_failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       IF(skipped, NULL, size) AS n_rows, IF(skipped, NULL, n_failed) AS n_failed_checks
FROM (SELECT *, level > min(level) FILTER (n_failed > 0) OVER () AS skipped FROM judged)
