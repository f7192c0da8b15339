SELECT universe_id, window_days, ticker,
       CASE WHEN decoupling_flag THEN 'decoupling' WHEN contagion_flag THEN 'contagion' ELSE 'neutral' END AS signal,
       count(*) AS n_days
FROM $decoupling_flags
GROUP BY ALL
