WITH onsets AS MATERIALIZED (
    SELECT universe_id, window_days, ticker, price_date FROM $decoupling_flags
    QUALIFY decoupling_flag AND NOT lag(decoupling_flag, 1, false) OVER (
        PARTITION BY universe_id, window_days, ticker ORDER BY price_date
    )
),
followed AS (
    SELECT universe_id, window_days, one.ticker AS leader, other.ticker AS follower, n_onsets, one.price_date,
           min(other.price_date - one.price_date) AS lag_days
    FROM (SELECT *, count(*) OVER (PARTITION BY universe_id, window_days, ticker) AS n_onsets FROM onsets) one
    JOIN onsets other USING (universe_id, window_days)
    WHERE one.ticker <> other.ticker AND other.price_date - one.price_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT universe_id, window_days, leader, follower, n_onsets, count(*) AS n_followed,
       count(*) / n_onsets AS follow_rate, mean(lag_days) AS avg_lag_days
FROM followed
GROUP BY universe_id, window_days, leader, follower, n_onsets
