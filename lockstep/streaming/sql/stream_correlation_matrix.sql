WITH merged AS MATERIALIZED $merged_prices
SELECT * FROM (WITH prices AS (FROM merged) FROM $correlation_matrix_latest)
