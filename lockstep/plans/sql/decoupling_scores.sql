SELECT * EXCLUDE (baseline_std), asset_avg_corr - baseline_corr AS decoupling_score,
       IF(baseline_std > 1e-13, decoupling_score / baseline_std, NULL) AS decoupling_zscore
FROM $drop_warmup
