SELECT *, mean(asset_avg_corr) OVER earlier AS baseline_corr,
       stddev_samp(asset_avg_corr) OVER earlier AS baseline_std
FROM $asset_avg_corr
WINDOW earlier AS (
    PARTITION BY universe_id, window_days, ticker ORDER BY price_date ROWS 60 PRECEDING EXCLUDE CURRENT ROW
)
