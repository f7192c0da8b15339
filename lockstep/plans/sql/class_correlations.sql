WITH classed AS (
    SELECT *, list_sort([coalesce(first_class, 'other'), coalesce(second_class, 'other')]) AS classes
    FROM $rolling_correlations
    LEFT JOIN $known_classes one (ticker_a, first_class) USING (ticker_a)
    LEFT JOIN $known_classes other (ticker_b, second_class) USING (ticker_b)
)
SELECT price_date, window_days, classes[1] AS class_a, classes[2] AS class_b, count(*) AS n_pairs,
       mean(correlation) AS avg_corr
FROM classed
GROUP BY ALL
