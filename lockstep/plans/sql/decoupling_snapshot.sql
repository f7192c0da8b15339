SELECT universe_id, price_date, ticker, ticker || ' — ' || coalesce(name, ticker) AS label, decoupling_zscore,
       CASE WHEN decoupling_flag THEN 'decoupling' WHEN contagion_flag THEN 'contagion' ELSE 'neutral' END AS signal
FROM $decoupling_leaderboard LEFT JOIN assets USING (ticker)
ORDER BY universe_id, decoupling_zscore NULLS LAST, ticker
