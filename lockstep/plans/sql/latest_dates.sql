SELECT universe_id, window_days, max(price_date)::VARCHAR AS latest_date FROM $universe_correlations GROUP BY ALL
