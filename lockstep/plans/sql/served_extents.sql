SELECT 'raw.prices' AS source, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM prices
UNION ALL
SELECT layer || '.' || model, n_rows, first_date, last_date FROM $build_models
UNION ALL
SELECT panel, count(position), min(price_date), max(price_date)
FROM (SELECT unnest(['heatmap', 'pair', 'regime', 'decoupling']) AS panel) LEFT JOIN $universe_dashboard USING (panel)
GROUP BY panel
