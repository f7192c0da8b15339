WITH cells AS MATERIALIZED (SELECT * FROM $correlation_matrix_latest WHERE window_days = 90),
axis AS (
    SELECT universe_id, price_date, ticker,
           row_number() OVER (PARTITION BY universe_id ORDER BY display_order, ticker)::INT AS axis_position
    FROM (SELECT DISTINCT universe_id, price_date, ticker_a AS ticker FROM cells)
    JOIN $asset_universe USING (universe_id, ticker)
)
SELECT down.universe_id, down.price_date, down.axis_position, down.ticker,
       list(correlation ORDER BY across.axis_position) AS correlations
FROM axis down
JOIN axis across USING (universe_id)
LEFT JOIN cells ON cells.universe_id = down.universe_id AND ticker_a = down.ticker AND ticker_b = across.ticker
GROUP BY ALL
