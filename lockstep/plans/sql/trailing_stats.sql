SELECT *, mean(avg_corr) OVER last_year AS roll_mean, stddev_samp(avg_corr) OVER last_year AS roll_std,
       count(*) OVER last_year AS roll_n
FROM $daily_corr_stats
WINDOW last_year AS (PARTITION BY universe_id, window_days ORDER BY price_date ROWS 251 PRECEDING)
