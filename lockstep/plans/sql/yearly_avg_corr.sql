SELECT universe_id, window_days, year(price_date)::INT AS price_year, count(*) AS n_days,
       mean(avg_corr) AS mean_corr
FROM $daily_corr_stats
GROUP BY ALL
