SELECT *, rank() OVER (PARTITION BY universe_id, window_days, start_date ORDER BY first_flag_date) AS move_order
FROM (
    SELECT universe_id, window_days, start_date, ticker, min(price_date) AS first_flag_date,
           min(price_date - start_date)::INT AS days_after_start, count(*) AS n_flag_days
    FROM $stress_episodes JOIN $decoupling_flags USING (universe_id, window_days)
    WHERE decoupling_flag AND price_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
