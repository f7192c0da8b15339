SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (message_id NOT IN (SELECT message_id FROM $usable_messages)) AS n_unusable,
       count(*) FILTER (sent_at > bar_at + INTERVAL 48 HOURS) AS n_late, count(DISTINCT ticker) AS n_tickers
FROM (SELECT DISTINCT * FROM quote_feed)
GROUP BY hour_start
