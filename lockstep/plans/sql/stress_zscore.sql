SELECT universe_id, price_date, window_days, avg_corr, lookback,
       CASE WHEN count(*) OVER past >= 60 AND stddev_samp(avg_corr) OVER past > 1e-13
            THEN (avg_corr - mean(avg_corr) OVER past) / stddev_samp(avg_corr) OVER past END AS corr_zscore
FROM (SELECT *, unnest([126, 252, 504]) AS lookback FROM $daily_corr_stats)
WINDOW past AS (PARTITION BY universe_id, window_days, lookback ORDER BY price_date ROWS lookback - 1 PRECEDING)
