SELECT window_days, count(*) AS n_rows, count(*) - count(correlation) AS n_null,
       count(*) FILTER (abs(correlation) > 1.0001) AS n_out_of_bounds,
       min(correlation) AS min_corr, max(correlation) AS max_corr, n_out_of_bounds = 0 AS passed
FROM $rolling_correlations
GROUP BY window_days
