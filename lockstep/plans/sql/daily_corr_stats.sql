SELECT universe_id, price_date, window_days, mean(correlation) AS avg_corr,
       stddev_samp(correlation) AS corr_dispersion, min(correlation) AS min_corr, max(correlation) AS max_corr,
       count(*) AS n_pairs
FROM $universe_correlations
GROUP BY ALL
