SELECT * EXCLUDE (correlation), mean(correlation) AS asset_avg_corr FROM $directed_pairs GROUP BY ALL
